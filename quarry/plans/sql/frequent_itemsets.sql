-- itemsets of size 1..3 in at least 1000 baskets
with t as (select basket_id, list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(line, ''), '[ \t\r\n]+'), lambda x: x <> ''))) items from basket_lines),
b as (select * from t where len(items) > 0),
e as (select basket_id, unnest(items) item from b),
l1 as (select [item] itemset, count(*) support from e group by item having count(*) >= 1000),
l2 as (select [a.item, b.item] itemset, count(*) support from e a join e b on a.basket_id = b.basket_id and a.item < b.item group by 1 having count(*) >= 1000),
l3 as (select [a.item, b.item, c.item] itemset, count(*) support from e a join e b on a.basket_id = b.basket_id and a.item < b.item
       join e c on c.basket_id = a.basket_id and b.item < c.item group by 1 having count(*) >= 1000)
select itemset, 1 as size, support from l1 union all select itemset, 2, support from l2 union all select itemset, 3, support from l3
