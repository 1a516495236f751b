-- The fields that the records of `entity` must hold.
case entity
    when 'customers' then ['customer_id', 'name', 'email', 'city', 'tier', 'is_deleted', 'updated_at']
    when 'orders' then ['order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'ordered_at', 'updated_at']
    when 'products' then ['product_id', 'product_name', 'category', 'updated_at']
end
