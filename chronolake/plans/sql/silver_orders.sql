select order_id, customer_id, product_id, quantity, unit_price, ordered_at, updated_at, order_amount, batch_no
from $order_versions
where replaced_in is null
