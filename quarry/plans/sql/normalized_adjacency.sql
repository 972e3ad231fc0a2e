-- entries of D^-1/2 A D^-1/2
with e as (select distinct graph_id, least(src, dst) u, greatest(src, dst) v from edge_list where src <> dst),
a as (select graph_id, u i, v j from e union all select graph_id, v, u from e),
dg as (select graph_id, i vertex, count(*) degree from a group by all)
select a.graph_id, i, j, 1 / sqrt(x.degree * y.degree) as value from a join dg x on x.graph_id = a.graph_id and x.vertex = i join dg y on y.graph_id = a.graph_id and y.vertex = j
