-- The trimmed key of every raw row.
select 'customers' as entity, batch_no, trim(customer_id, ' ') as business_key from raw_customers
union all
select 'orders', batch_no, trim(order_id, ' ') from raw_orders
union all
select 'products', batch_no, trim(product_id, ' ') from raw_products
