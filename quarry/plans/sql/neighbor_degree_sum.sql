-- sum of neighbour degrees per vertex
with e as (select distinct graph_id, least(src, dst) u, greatest(src, dst) v from edge_list where src <> dst),
a as (select graph_id, u i, v j from e union all select graph_id, v, u from e),
dg as (select graph_id, i vertex, count(*) degree from a group by all)
select a.graph_id, i as vertex, sum(y.degree)::bigint as total from a join dg y on y.graph_id = a.graph_id and y.vertex = j group by all
