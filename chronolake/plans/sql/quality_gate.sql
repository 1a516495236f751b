with customers as $silver_customers, facts as $gold_rerun, cells as (
    select 'customers.customer_id' as subject, customer_id as value from customers
    union all select 'customers.updated_at', updated_at::varchar from customers
    union all select 'orders.order_id', order_id from $silver_orders
    union all select 'products.product_id', product_id from $silver_products
    union all select 'dimension.customer_version_key', customer_version_key from stored_history
    union all select 'dimension.customer_id', customer_id from stored_history
    union all select 'facts.order_id', order_id from facts
    union all select 'facts.customer_version_key', customer_version_key from facts
    union all select 'facts.product_name', product_name from facts
), keys (subject) as (
    values ('customers.customer_id'), ('orders.order_id'), ('products.product_id'),
        ('dimension.customer_version_key'), ('facts.order_id')
), required (subject) as (
    from keys
    union all
    values ('customers.updated_at'), ('dimension.customer_id'), ('facts.customer_version_key'), ('facts.product_name')
), repeated as (
    select subject from cells where value is not null group by subject, value having count(*) > 1
)
select *, violations = 0 as passed
from (
    select subject, 'unique' as test, (select count(*) from repeated where subject = keys.subject) as violations
        from keys
    union all
    select subject, 'not_null', (select count(*) from cells where subject = required.subject and value is null)
        from required
    union all select 'dimension', 'one_current', count(*) from $check_one_current
    union all select 'dimension', 'no_overlap', count(*) from $check_no_overlap
    union all select 'facts', 'reconcile', count(*) from $check_reconcile where month is null and mismatch
)
