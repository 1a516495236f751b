with all_but_newest as (
    select * from raw_orders where batch_no < (select max(batch_no) from raw_orders)
)
select * from (with raw_orders as (from all_but_newest) select * from $silver_orders)
