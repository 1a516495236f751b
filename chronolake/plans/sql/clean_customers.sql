select * exclude (untouched)
from $parsed_customers
where columns(* exclude (name, city, untouched)) is not null
