select
    split_part(object_key, '/', 2) as batch_id, split_part(object_key, '/', 3) as file, content,
    list_filter(string_split(content, chr(10)), lambda line: line != '') as lines
from bronze_objects
where regexp_full_match(object_key, 'bronze/[^/]+/[^/]+')
