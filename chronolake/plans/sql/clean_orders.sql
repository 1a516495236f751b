select * exclude (untouched)
from $parsed_orders
where columns(* exclude (untouched)) is not null
