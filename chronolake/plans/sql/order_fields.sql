-- The seven order fields of the JSON value `record`.
struct_pack(
    order_id := record ->> 'order_id', customer_id := record ->> 'customer_id', product_id := record ->> 'product_id',
    quantity := record ->> 'quantity', unit_price := record ->> 'unit_price', ordered_at := record ->> 'ordered_at',
    updated_at := record ->> 'updated_at'
)
