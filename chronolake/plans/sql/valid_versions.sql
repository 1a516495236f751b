-- The valid rows of all entities, with their attributes as one JSON text.
select 'customers' as entity, batch_no, customer_id as business_key, updated_at,
    to_json(struct_pack(name, email, city, tier, is_deleted))::varchar as content
from $clean_customers
union all
select 'orders', batch_no, order_id, updated_at, concat(
    '{"customer_id":', to_json(customer_id), ',"product_id":', to_json(product_id), ',"quantity":', quantity,
    ',"unit_price":', unit_price, ',"ordered_at":"', strftime(timezone('UTC', ordered_at), '%Y-%m-%dT%H:%M:%S.%fZ'),
    '","order_amount":', order_amount, '}'
)
from $clean_orders
union all
select 'products', batch_no, product_id, updated_at, to_json(struct_pack(product_name, category))::varchar
from $clean_products
