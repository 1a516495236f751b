select
    order_id, customer_id, product_id, arrival_batch,
    case when customer_batch is not null and product_batch is not null
        then greatest(arrival_batch, customer_batch, product_batch) end as released_batch
from (select order_id, customer_id, product_id, min(batch_no) as arrival_batch from $clean_orders group by all)
left join (select customer_id, min(batch_no) as customer_batch from $clean_customers group by all) using (customer_id)
left join (select product_id, min(batch_no) as product_batch from $clean_products group by all) using (product_id)
where released_batch is null or released_batch > arrival_batch
