select
    * exclude (batch_no),
    count(distinct (customer_id, product_id, quantity, unit_price, ordered_at))
        over (partition by order_id, updated_at) > 1 as ambiguous
from $clean_orders
qualify row_number() over (
    partition by order_id
    order by updated_at desc, batch_no, ordered_at desc, quantity desc, unit_price desc, customer_id desc,
        product_id desc
) = 1
