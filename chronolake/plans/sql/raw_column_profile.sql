select
    entity, batch_no, field, count(*) as row_count, count(*) filter (value is null) as null_count,
    count(*) filter (trim(value, ' ') = '') as blank_count, count(distinct value) as distinct_count,
    max(length(value))::int as max_length
from (
    select 'customers' as entity, batch_no, field, value from raw_customers
    unpivot include nulls (value for field in (customer_id, name, email, city, tier, is_deleted, updated_at))
    union all
    select 'orders', batch_no, field, value from raw_orders
    unpivot include nulls (value for field in (order_id, customer_id, product_id, quantity, unit_price, ordered_at,
        updated_at))
    union all
    select 'products', batch_no, field, value from raw_products
    unpivot include nulls (value for field in (product_id, product_name, category, updated_at))
)
group by all
