-- baskets of distinct sorted item codes
with t as (select basket_id, list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(line, ''), '[ \t\r\n]+'), lambda x: x <> ''))) items from basket_lines),
b as (select * from t where len(items) > 0),
e as (select basket_id, unnest(items) item from b)
select basket_id, items, len(items)::int as n_items from b
