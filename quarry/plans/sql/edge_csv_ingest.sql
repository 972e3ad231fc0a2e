-- valid lines of CSV edge-list files
with f as (select graph_id, line_no, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) t from edge_csv_lines)
select graph_id, line_no, try_cast(t[1] as bigint) src, try_cast(t[2] as bigint) dst, try_cast(t[3] as double) weight from f
where len(t) in (2, 3) and regexp_full_match(t[1], '[0-9]+') and regexp_full_match(t[2], '[0-9]+')
  and try_cast(t[1] as bigint) is not null and try_cast(t[2] as bigint) is not null
  and (len(t) = 2 or regexp_full_match(t[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
