select
    o.customer_city_at_order as old_city, v.city as new_city, count(*) as order_count,
    count(distinct o.customer_id) as customer_count, sum(order_amount)::decimal(30, 2) as revenue
from $fact_orders o
left join $history_correction v on $version_holds_order
where old_city is distinct from new_city
group by all
