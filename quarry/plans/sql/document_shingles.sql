-- distinct 5-character shingles per document, ASCII spaces deleted
with t as (select doc_id, replace(content, ' ', '') t from text_files where content is not null),
s as (select doc_id, case when length(t) >= 5 then substring(t, i, 5) else t end shingle
      from t, range(1, greatest(length(t) - 5 + 1, 1) + 1) r(i) where length(t) > 0),
ds as (select distinct doc_id, shingle from s)
select doc_id, shingle from ds
