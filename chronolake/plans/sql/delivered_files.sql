-- Every delivered file, whether it is refused, and its records as lists of the contract's fields.
with files as (select * from drop_files where entity in ('customers', 'products'))
select * from $csv_records
union all by name
select * exclude (elements),
    list_transform(elements, lambda element: list_transform($contract_fields,
        lambda field: element ->> field)) as records
from $order_files
union all by name
select * exclude (content) from drop_files where entity not in ('customers', 'orders', 'products')
