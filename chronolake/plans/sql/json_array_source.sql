select file_id, position, unnest($order_fields)
from (
    select file_id, (generate_subscripts(elements, 1) - 1)::int as position, unnest(elements) as record
    from $order_files
    where not refused
)
