-- best and final state per run
with d as (select run_id, file_name, list_transform(list_filter(string_split(line, chr(9)), lambda x: x <> ''), lambda x: try_cast(trim(x) as bigint)) f
           from run_log where not (starts_with(line, '#') or trim(line) = '' or starts_with(line, 'Round'))),
p as (select run_id, regexp_extract(file_name, '^(.*)\.graph_NS_(.+?)_GICP_(.+?)_T_([^_]+)_D_([^_]+)_RNSS_([^_]+)_URSS_([^_]+)_A_([^_]+)_R_([^_]+)\.txt$',
        ['graph', 'policy', 'init', 't', 'd', 'rnss', 'urss', 'a', 'r']) m, f from d
      where len(f) = 4 and list_bool_and(list_transform(f, lambda x: x is not null))),
h as (select run_id, m.graph, m.policy, m.init, m.t::double temperature, m.d::double delta, m.rnss::int rnss, m.urss::int urss, m.a::double alpha, m.r::int rounds,
      f[1]::int round, f[2] edge_cut, f[3] swaps, f[4] migrations from p)
select run_id, any_value(graph) as graph, count(*) as rounds_logged, count(*) = any_value(rounds) as completed, min(edge_cut) as best_cut,
  arg_min(round, (edge_cut, round)) as best_round, arg_max(edge_cut, round) as final_cut, arg_max(swaps, round) as final_swaps, arg_max(migrations, round) as final_migrations
from h group by run_id
