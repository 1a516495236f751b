select
    product_id, product_name, category,
    replace(strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') as updated_at
from catalog_products
