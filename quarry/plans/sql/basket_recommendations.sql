-- items that a basket lacks although a rule from a frequent pair or triple (1% of the baskets) expects them
with t as (select basket_id, list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(line, ''), '[ \t\r\n]+'), lambda x: x <> ''))) items from basket_lines),
b as (select * from t where len(items) > 0),
n as (select count(*) n from b),
e as (select basket_id, unnest(items) item from b),
s1 as (select [item] s, count(*) support from e group by item having 100 * count(*) >= (select n from n)),
f as (select * from e where [item] in (select s from s1)),
s2 as (select [x.item, y.item] s, count(*) support from f x join f y on x.basket_id = y.basket_id and x.item < y.item
       group by x.item, y.item having 100 * count(*) >= (select n from n)),
s3 as (select [x.item, y.item, z.item] s, count(*) support from f x join f y on x.basket_id = y.basket_id and x.item < y.item
       join f z on y.basket_id = z.basket_id and y.item < z.item
       where [x.item, y.item] in (select s from s2)
       group by x.item, y.item, z.item having 100 * count(*) >= (select n from n)),
sets as (from s1 union all from s2 union all from s3),
rules as (select a.s ante, list_filter(i.s, lambda x: not list_contains(a.s, x)) cons, i.support / a.support confidence
          from sets i join sets a on len(a.s) < len(i.s) and list_has_all(i.s, a.s) where i.support / a.support > 0.5),
lacking as (select b.basket_id, r.confidence, unnest(list_filter(r.cons, lambda x: not list_contains(b.items, x))) item
            from b join rules r on list_has_all(b.items, r.ante))
select basket_id, item, max(confidence) confidence, count(*) rules from lacking group by basket_id, item
