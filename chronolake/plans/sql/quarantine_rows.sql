select
    batch_no, entity, trim(raw_key, ' ') as business_key, 'contract_validation_failed' as reject_reason,
    failed_fields, raw_record::varchar as raw_record
from (
    select batch_no, 'customers' as entity, untouched.customer_id as raw_key, to_json(untouched) as raw_record,
        concat_ws(
        ',', if(customer_id is null, 'customer_id', null), if(email is null, 'email', null),
        if(is_deleted is null, 'is_deleted', null), if(tier is null, 'tier', null),
        if(updated_at is null, 'updated_at', null)
    ) as failed_fields
    from $parsed_customers
    union all
    select batch_no, 'orders', untouched.order_id, to_json(untouched), concat_ws(
        ',', if(customer_id is null, 'customer_id', null),
        if(order_amount is null and quantity is not null and unit_price is not null, 'order_amount', null),
        if(order_id is null, 'order_id', null), if(ordered_at is null, 'ordered_at', null),
        if(product_id is null, 'product_id', null), if(quantity is null, 'quantity', null),
        if(unit_price is null, 'unit_price', null), if(updated_at is null, 'updated_at', null)
    )
    from $parsed_orders
    union all
    select batch_no, 'products', untouched.product_id, to_json(untouched), concat_ws(
        ',', if(category is null, 'category', null), if(product_id is null, 'product_id', null),
        if(product_name is null, 'product_name', null), if(updated_at is null, 'updated_at', null)
    )
    from $parsed_products
)
where failed_fields != ''
