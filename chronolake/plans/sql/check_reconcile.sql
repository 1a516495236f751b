select
    month,
    count(*) filter (side = 'silver') as silver_rows,
    count(*) filter (side = 'fact') as fact_rows,
    coalesce(sum(order_amount) filter (side = 'silver'), 0)::decimal(30, 2) as silver_amount,
    coalesce(sum(order_amount) filter (side = 'fact'), 0)::decimal(30, 2) as fact_amount,
    silver_rows != fact_rows or silver_amount != fact_amount as mismatch
from (
    select 'silver' as side, $order_month as month, order_amount from $silver_orders
    union all
    select 'fact', $order_month, order_amount from $gold_rerun
)
group by rollup (month)
