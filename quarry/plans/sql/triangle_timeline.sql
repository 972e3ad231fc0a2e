-- Triangles after every effective op: the common neighbours of the op's ends at that moment, added up.
with clean as (
  select distinct on (seq) seq, graph_id, least(u, v) u, greatest(u, v) v, op
  from edge_stream where op in ('+', '-') and u <> v
), effective as (
  select * from (select *, lag(op, 1, '-') over (partition by graph_id, u, v order by seq) before from clean) where op <> before
), lives as (
  select graph_id, u, v, op, seq s, lead(seq, 1, 9223372036854775807) over (partition by graph_id, u, v order by seq) e from effective
), ends as (
  select graph_id, u a, v b, s, e from lives where op = '+'
  union all select graph_id, v, u, s, e from lives where op = '+'
), changes as (
  select o.graph_id, o.seq, count(*) n
  from effective o
  join ends x on x.graph_id = o.graph_id and x.a = o.u and x.s < o.seq and o.seq < x.e
  join ends y on y.graph_id = o.graph_id and y.a = o.v and y.b = x.b and y.s < o.seq and o.seq < y.e
  group by all
)
select graph_id, seq, op, change, sum(change) over (partition by graph_id order by seq)::bigint triangles
from (select graph_id, seq, op, case op when '+' then coalesce(n, 0) else -coalesce(n, 0) end change
      from effective left join changes using (graph_id, seq))
