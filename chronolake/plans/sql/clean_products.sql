select * exclude (untouched)
from $parsed_products
where columns(* exclude (untouched)) is not null
