-- Whether the customer version `v` is the one that the order `o` is attributed to.
v.customer_id = o.customer_id and not v.is_deleted
    and v.valid_from <= o.ordered_at and o.ordered_at < coalesce(v.valid_to, 'infinity')
