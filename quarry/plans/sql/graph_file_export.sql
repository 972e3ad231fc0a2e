-- Adjacency-list files of the CSV graphs: a header, then one line of neighbour numbers per vertex.
with e as (
with f as (select graph_id, line_no, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) t from edge_csv_lines)
select graph_id, line_no, try_cast(t[1] as bigint) src, try_cast(t[2] as bigint) dst, try_cast(t[3] as double) weight from f
where len(t) in (2, 3) and regexp_full_match(t[1], '[0-9]+') and regexp_full_match(t[2], '[0-9]+')
  and try_cast(t[1] as bigint) is not null and try_cast(t[2] as bigint) is not null
  and (len(t) = 2 or regexp_full_match(t[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
), a as (select distinct graph_id, src i, dst j from e where src <> dst union select distinct graph_id, dst, src from e where src <> dst),
v as (select graph_id, i, row_number() over (partition by graph_id order by i) n from (select distinct graph_id, i from a))
select graph_id, 1 line_no, null::bigint vertex, count(distinct i) || ' ' || count(*) // 2 line from a group by graph_id
union all
select a.graph_id, v.n + 1, a.i, string_agg(w.n, ' ' order by w.n)
from a join v on v.graph_id = a.graph_id and v.i = a.i join v w on w.graph_id = a.graph_id and w.i = a.j group by all
