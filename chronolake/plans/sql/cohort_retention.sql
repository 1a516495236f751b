with orders as $silver_orders, members as (
    select o.customer_id, $order_month as cohort_month, v.tier as first_tier,
        count(*) over (partition by cohort_month, first_tier) as cohort_size
    from (select customer_id, min(ordered_at) as ordered_at from orders group by all) o
    left join $scd2_snapshot v on $version_holds_order
)
select
    cohort_month, first_tier, date_diff('month', cohort_month, $order_month)::int as months_since,
    count(distinct customer_id) as buyers, cohort_size, sum(order_amount)::decimal(30, 2) as revenue
from orders join members using (customer_id)
group by all
