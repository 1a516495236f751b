-- The facts after each batch in `applied`, with no other batch counted.
with kept_customers as (from raw_customers semi join applied using (batch_no)),
    kept_orders as (from raw_orders semi join applied using (batch_no)),
    kept_products as (from raw_products semi join applied using (batch_no))
select * from (
    with raw_customers as (from kept_customers), raw_orders as (from kept_orders), raw_products as (from kept_products)
    select * from $facts_after_each_batch
)
