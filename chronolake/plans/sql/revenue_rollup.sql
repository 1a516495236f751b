select
    (3 - bit_count(grouping(month, tier, category)))::int as level, month, tier, category, count(*) as order_count,
    sum(quantity)::bigint as units, count(distinct customer_id) as buyers, sum(order_amount)::decimal(30, 2) as revenue
from (select *, $order_month as month, customer_tier_at_order as tier from $fact_orders)
group by rollup (month, tier, category)
having order_count > 0
