select *, (sum(revenue) over (partition by customer_id order by valid_from))::decimal(30, 2) as lifetime_revenue
from (
    select
        v.customer_id, v.valid_from, v.valid_to, v.city, v.tier, count(o.order_id) as order_count,
        coalesce(sum(o.order_amount), 0)::decimal(30, 2) as revenue, max(o.ordered_at) as last_ordered_at
    from $scd2_snapshot v
    left join $silver_orders o on $version_holds_order
    where not v.is_deleted
    group by all
)
