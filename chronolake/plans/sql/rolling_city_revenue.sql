with daily as (
    select customer_city_at_order as city, timezone('UTC', ordered_at)::date as order_date,
        sum(order_amount)::decimal(30, 2) as revenue
    from $fact_orders
    group by all
)
select
    today.*,
    (sum(earlier.revenue) filter (today.order_date - earlier.order_date < 7))::decimal(30, 2) as revenue_7d,
    sum(earlier.revenue)::decimal(30, 2) as revenue_to_date
from daily today
join daily earlier on earlier.city is not distinct from today.city and earlier.order_date <= today.order_date
group by all
