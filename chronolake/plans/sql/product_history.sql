select product_id, product_name, category, valid_from, valid_to, valid_to is null as is_current from $product_versions
