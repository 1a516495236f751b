-- Every raw order row; a field that breaks its rule is null.
select *, try_cast(quantity * unit_price::decimal(27, 2) as decimal(20, 2)) as order_amount
from (
    select
        batch_no,
        nullif(trim(raw.order_id, ' '), '') as order_id,
        nullif(trim(raw.customer_id, ' '), '') as customer_id,
        nullif(trim(raw.product_id, ' '), '') as product_id,
        case when regexp_full_match(trim(raw.quantity, ' '), '[1-9]\d*')
            then try_cast(raw.quantity as int) end as quantity,
        case when regexp_full_match(trim(raw.unit_price, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            and try_cast(raw.unit_price as decimal(18, 2)) >= 0
            then try_cast(raw.unit_price as decimal(18, 2)) end as unit_price,
        list_transform([trim(raw.ordered_at, ' ')], lambda text: $parsed_time)[1] as ordered_at,
        list_transform([trim(raw.updated_at, ' ')], lambda text: $parsed_time)[1] as updated_at,
        struct_pack(
            raw.customer_id, raw.order_id, raw.ordered_at, raw.product_id, raw.quantity, raw.unit_price, raw.updated_at
        ) as untouched
    from raw_orders raw
)
