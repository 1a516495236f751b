with applied as materialized (select batch_no from $batch_preflight where status = 'applied'),
    kept_customers as (from raw_customers semi join applied using (batch_no)),
    kept_orders as (from raw_orders semi join applied using (batch_no)),
    kept_products as (from raw_products semi join applied using (batch_no))
select table_name, row_count, key_count, newest_at, amount::decimal(30, 2) as amount from (
    with raw_customers as (from kept_customers), raw_orders as (from kept_orders), raw_products as (from kept_products)
    select 'silver.orders' as table_name, count(*) as row_count, count(distinct order_id) as key_count,
        max(updated_at) as newest_at, coalesce(sum(order_amount), 0) as amount
    from $silver_orders
    union all
    select 'silver.customers', count(*), count(distinct customer_id), max(updated_at), null from $silver_customers
    union all
    select 'silver.products', count(*), count(distinct product_id), max(updated_at), null from $silver_products
    union all
    select unnest(['gold.customer_history', 'gold.dim_customer_scd2']), count(*), count(distinct customer_id),
        max(valid_from), null
    from $scd2_snapshot
    union all
    select 'gold.fact_orders', count(*), count(distinct order_id), max(ordered_at), coalesce(sum(order_amount), 0)
    from $fact_orders
    union all
    select 'gold.revenue_by_city', count(*), count(*), null, coalesce(sum(revenue), 0) from $revenue_by_city
)
