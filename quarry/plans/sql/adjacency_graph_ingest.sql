-- vertices with neighbour lists of every adjacency file
with h as (select graph_id, min(line_no) hn from adjacency_lines where left(line, 1) not in ('%', '#') group by 1),
hdr as (select a.graph_id, hn, list_filter(string_split(trim(line), ' '), lambda x: x <> '') t from adjacency_lines a join h on a.graph_id = h.graph_id and a.line_no = h.hn),
vx as (select a.graph_id, line_no - hn vertex, list_transform(list_filter(string_split(line, ' '), lambda x: x <> ''), lambda x: x::bigint) neighbors
       from adjacency_lines a join h using (graph_id) where line_no > hn and left(line, 1) not in ('%', '#')),
lab as (select graph_id, line_no vertex, trim(label)::int part from partition_labels where regexp_full_match(trim(label), '[0-9]+')),
en as (select graph_id, vertex v, unnest(neighbors) w from vx where graph_id in (select graph_id from lab)),
ce as (select en.graph_id, v, w, a.part cv, b.part cw from en join lab a on a.graph_id = en.graph_id and a.vertex = v join lab b on b.graph_id = en.graph_id and b.vertex = w),
dm as (select graph_id, v, cw, count(*) n from ce group by all),
pairs as (select distinct ce.graph_id, v p, w q, cv cp, cw cq from ce where cv <> cw),
ut as (select pairs.*, pow(coalesce(a.n, 0), 2) + pow(coalesce(b.n, 0), 2) old_utility, pow(coalesce(c.n, 0), 2) + pow(coalesce(d.n, 0), 2) new_utility from pairs
  left join dm a on a.graph_id = pairs.graph_id and a.v = p and a.cw = cp left join dm b on b.graph_id = pairs.graph_id and b.v = q and b.cw = cq
  left join dm c on c.graph_id = pairs.graph_id and c.v = p and c.cw = cq left join dm d on d.graph_id = pairs.graph_id and d.v = q and d.cw = cp)
select graph_id, vertex, neighbors from vx
