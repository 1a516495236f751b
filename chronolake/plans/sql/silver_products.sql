select product_id, product_name, category, updated_at, batch_no
from $product_versions
where replaced_in is null
