with orders as (
    select order_amount, customer_city_at_order as was, city as now, was is distinct from now as moved
    from $fact_orders left join $silver_customers using (customer_id)
)
select
    city,
    sum(if(side = 'was', order_amount, 0))::decimal(30, 2) as historical_revenue,
    sum(if(side = 'now', order_amount, 0))::decimal(30, 2) as current_revenue,
    count(*) filter (side = 'was' and moved) as moved_out_orders,
    count(*) filter (side = 'now' and moved) as moved_in_orders
from (select 'was' as side, was as city, * from orders union all select 'now', now, * from orders)
group by city
