with files as (
    select * from drop_files where entity in ('customers', 'products')
), tables as $csv_tables, arrays as $order_files, elements as (
    select file_id, entity, unnest(elements) as element from arrays
), layouts as (
    select file_id, entity, header as names from tables where header is not null
    union
    select file_id, entity, json_keys(element) from elements where json_type(element) = 'OBJECT'
), problems as (
    select file_id, 'unreadable' as problem, null as field from tables where header is null
    union select file_id, 'unreadable', null from arrays where elements is null
    union select file_id, 'not_object', null from elements where json_type(element) is distinct from 'OBJECT'
    union select file_id, 'missing_field', unnest(list_filter($contract_fields, lambda name: name not in names))
        from layouts
    union select file_id, 'extra_field',
        unnest(list_filter(names, lambda name: not list_contains($contract_fields, name))) from layouts
    union select file_id, 'duplicate_header', name
    from (select file_id, unnest(header) as name from tables) group by file_id, name having count(*) > 1
)
select *, problem != 'extra_field' as fatal from problems
