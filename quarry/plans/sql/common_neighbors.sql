-- common neighbours of the ends of every live edge
with c as (select distinct seq, graph_id, least(u, v) u, greatest(u, v) v, op from edge_stream
           where op in ('+', '-') and u is not null and v is not null and u <> v),
r as (select *, op <> coalesce(lag(op) over (partition by graph_id, u, v order by seq), '-') eff from c),
l as (select graph_id, u, v, max(seq) filter (where eff and op = '+') added_seq from r group by 1, 2, 3 having arg_max(op, seq) = '+'),
t as (select a.graph_id, a.u a, a.v b, b.v c from l a join l b on a.graph_id = b.graph_id and a.v = b.u
      join l c on c.graph_id = a.graph_id and c.u = a.u and c.v = b.v),
e as (select graph_id, a u, b v from t union all select graph_id, a, c from t union all select graph_id, b, c from t),
k as (select graph_id, u, v, count(*) n from e group by all)
select l.graph_id, l.u, l.v, coalesce(n, 0) as common from l left join k using (graph_id, u, v)
