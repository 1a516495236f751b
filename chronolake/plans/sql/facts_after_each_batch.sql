-- The facts as they stand after each batch, none being refused.
with batches as (
    select distinct batch_no as after from $raw_keys
), orders as (
    select * from batches join $order_versions on batch_no <= after and coalesce(after < replaced_in, true)
), products as (
    select * from batches join $product_versions on batch_no <= after and coalesce(after < replaced_in, true)
), versions as (
    select * replace (if(replaced_in <= after, valid_to, null) as valid_to)
    from batches join $customer_versions on batch_no <= after
)
select
    o.after, o.order_id, o.customer_id, o.product_id, o.ordered_at, o.quantity, o.unit_price, o.order_amount,
    p.product_name, p.category, v.city, v.tier
from orders o
left join products p on p.after = o.after and p.product_id = o.product_id
left join versions v on v.after = o.after and $version_holds_order
