-- embedding rows scaled to unit Euclidean length (null when not normalisable)
select vec_id,
  case when embedding is null or len(embedding) = 0 or list_bool_or(list_transform(embedding, lambda x: x is null or isnan(x)))
         or list_sum(list_transform(embedding, lambda x: x::double * x::double)) = 0 then null
       else list_transform(embedding, lambda x: x::double / sqrt(list_sum(list_transform(embedding, lambda y: y::double * y::double)))) end as unit
from embeddings
