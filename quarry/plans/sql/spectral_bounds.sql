-- Bounds of the leading adjacency eigenvalue from degrees and from walks of two and three steps.
with a as (
  select distinct graph_id, src i, dst j from edge_list where src <> dst
  union select distinct graph_id, dst, src from edge_list where src <> dst
), one as (select graph_id, i, count(*)::double w from a group by all),
two as (select a.graph_id, a.i, sum(w) w from a join one on one.graph_id = a.graph_id and one.i = a.j group by all),
three as (select a.graph_id, a.i, sum(w) w from a join two on two.graph_id = a.graph_id and two.i = a.j group by all)
select graph_id, count(*) vertices, sqrt(avg(one.w * one.w)) degree_lower, max(one.w) degree_upper,
       sqrt(sum(three.w * three.w) / sum(two.w * two.w)) walk_lower, max(three.w / two.w) walk_upper
from one join two using (graph_id, i) join three using (graph_id, i) group by graph_id
