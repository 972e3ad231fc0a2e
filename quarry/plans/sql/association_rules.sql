-- rules of frequent 3-itemsets with confidence above 0.5
with t as (select basket_id, list_sort(list_distinct(list_filter(regexp_split_to_array(coalesce(line, ''), '[ \t\r\n]+'), lambda x: x <> ''))) items from basket_lines),
b as (select * from t where len(items) > 0),
e as (select basket_id, unnest(items) item from b),
l1 as (select [item] itemset, count(*) support from e group by item having count(*) >= 1000),
l2 as (select [a.item, b.item] itemset, count(*) support from e a join e b on a.basket_id = b.basket_id and a.item < b.item group by 1 having count(*) >= 1000),
l3 as (select [a.item, b.item, c.item] itemset, count(*) support from e a join e b on a.basket_id = b.basket_id and a.item < b.item
       join e c on c.basket_id = a.basket_id and b.item < c.item group by 1 having count(*) >= 1000),
sp as (select itemset, list_filter(itemset, lambda x, i: ((m >> (i - 1)) & 1) = 1) antecedent from l3, range(1, 7) r(m)),
sp2 as (select itemset, antecedent, list_filter(itemset, lambda x: not list_contains(antecedent, x)) consequent from sp),
lo as (select * from l1 union all select * from l2)
select antecedent, consequent, sp2.itemset, l3.support, lo.support as antecedent_support, l3.support / lo.support as confidence
from sp2 join l3 using (itemset) join lo on lo.itemset = sp2.antecedent where l3.support / lo.support > 0.5
