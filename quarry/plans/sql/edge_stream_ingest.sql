-- one row per delivered seq of a valid op, edge ends ordered
select distinct
  seq, graph_id, least(u, v) as u, greatest(u, v) as v, op, event_time
from edge_stream
where op in ('+', '-') and u is not null and v is not null and u <> v
