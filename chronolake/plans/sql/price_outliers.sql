select
    order_id, product_id, unit_price, median_price,
    case
        when unit_price > 10 * median_price::decimal(22, 2) then 'high'
        when 10 * unit_price::decimal(22, 2) < median_price then 'low'
    end as direction
from $silver_orders
join (
    select product_id, list(unit_price order by unit_price)[(count(*) + 1) // 2] as median_price
    from $silver_orders
    group by product_id
) using (product_id)
where direction is not null
