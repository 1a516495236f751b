with recursive accounts as materialized (
    select distinct customer_id, email from $clean_customers
), links as materialized (
    select distinct one.customer_id, other.customer_id as linked from accounts one join accounts other using (email)
), reachable as (
    select customer_id, linked from links
    union
    select reachable.customer_id, links.linked from reachable join links on links.customer_id = reachable.linked
)
select customer_id, min(linked) as identity_id, count(*) as group_size from reachable group by all
