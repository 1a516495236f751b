select
    new.batch_no, new.order_id, if(old.order_id is null, 'insert', 'update') as operation, new.updated_at,
    old.order_amount as old_amount, new.order_amount as new_amount,
    case when old.order_id is not null then concat_ws(
        ',', if(old.customer_id != new.customer_id, 'customer_id', null),
        if(old.ordered_at != new.ordered_at, 'ordered_at', null),
        if(old.product_id != new.product_id, 'product_id', null),
        if(old.quantity != new.quantity, 'quantity', null), if(old.unit_price != new.unit_price, 'unit_price', null)
    ) end as changed_fields
from $order_versions new
left join $order_versions old on old.order_id = new.order_id and old.replaced_in = new.batch_no
