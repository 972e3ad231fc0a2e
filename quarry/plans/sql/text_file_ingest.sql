-- documents of the corpus: file name after the last '/', code-point length
select doc_id, regexp_extract(path, '[^/]*$') as file_name, content as text, length(content)::int as n_chars
from text_files where content is not null
