-- The elements of each delivered order file, null unless it is an array, and whether the file is refused.
select
    * exclude (content, document),
    case when json_type(document) = 'ARRAY' then json_extract(document, '$[*]') end as elements,
    coalesce(len(list_filter(
        elements, lambda element: not coalesce(list_has_all(json_keys(element), $contract_fields), false)
    )) > 0, true) as refused
from (select *, $json_document as document from drop_files where entity = 'orders')
