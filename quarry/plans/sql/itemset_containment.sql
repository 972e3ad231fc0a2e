-- baskets that contain all items of each looked-up set
with b as (select list_distinct(list_filter(regexp_split_to_array(coalesce(line, ''), '[ \t\r\n]+'), lambda x: x <> '')) items from basket_lines),
s as (select set_id, items, items is null or len(list_filter(items, lambda x: x is null)) > 0 unusable from itemset_lookups)
select set_id, case when unusable then null else (select count(*) from b where len(b.items) > 0 and list_has_all(b.items, s.items)) end baskets from s
