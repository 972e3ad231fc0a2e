-- edges live after replaying each graph's clean ops in seq order
with c as (select distinct seq, graph_id, least(u, v) u, greatest(u, v) v, op from edge_stream
           where op in ('+', '-') and u is not null and v is not null and u <> v),
r as (select *, op <> coalesce(lag(op) over (partition by graph_id, u, v order by seq), '-') eff from c),
l as (select graph_id, u, v, max(seq) filter (where eff and op = '+') added_seq from r group by 1, 2, 3 having arg_max(op, seq) = '+')
select graph_id, u, v, added_seq from l
