-- every 2-item subset of every basket
with t as (select basket_id, list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(line, ''), '[ \t\r\n]+'), lambda x: x <> ''))) items from basket_lines),
b as (select * from t where len(items) > 0),
e as (select basket_id, unnest(items) item from b)
select a.basket_id, [a.item, b.item] as itemset from e a join e b on a.basket_id = b.basket_id and a.item < b.item
