-- adjacency entries of each simple graph
with e as (select distinct graph_id, least(src, dst) u, greatest(src, dst) v from edge_list where src <> dst),
a as (select graph_id, u i, v j from e union all select graph_id, v, u from e),
dg as (select graph_id, i vertex, count(*) degree from a group by all)
select graph_id, i, j, 1.0::double as value from a
