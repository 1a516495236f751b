select
    o.order_id, o.customer_id, o.order_amount, o.customer_city_at_order as snapshot_city,
    o.customer_tier_at_order as snapshot_tier, v.city as event_city, v.tier as event_tier
from $fact_orders o
left join $customer_event_history v on $version_holds_order
where snapshot_city is distinct from event_city or snapshot_tier is distinct from event_tier
