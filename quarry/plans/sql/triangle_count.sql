-- live edges and triangles per graph with a clean op
with c as (select distinct seq, graph_id, least(u, v) u, greatest(u, v) v, op from edge_stream
           where op in ('+', '-') and u is not null and v is not null and u <> v),
r as (select *, op <> coalesce(lag(op) over (partition by graph_id, u, v order by seq), '-') eff from c),
l as (select graph_id, u, v, max(seq) filter (where eff and op = '+') added_seq from r group by 1, 2, 3 having arg_max(op, seq) = '+'),
t as (select a.graph_id, a.u a, a.v b, b.v c from l a join l b on a.graph_id = b.graph_id and a.v = b.u
      join l c on c.graph_id = a.graph_id and c.u = a.u and c.v = b.v),
g as (select distinct graph_id from c),
nl as (select graph_id, count(*) n from l group by 1),
nt as (select graph_id, count(*) n from t group by 1)
select g.graph_id, coalesce(nl.n, 0) as live_edges, coalesce(nt.n, 0) as triangles from g left join nl using (graph_id) left join nt using (graph_id)
