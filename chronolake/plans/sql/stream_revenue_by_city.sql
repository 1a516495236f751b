select timezone('UTC', ordered_at)::date as order_date, city, count(*) as order_count,
    sum(order_amount)::decimal(30, 2) as revenue
from $stream_silver_upsert o
left join $scd2_snapshot v on $version_holds_order
group by all
