select
    batch_no, input_rows, count(order_id) as valid_rows, input_rows - valid_rows as rejected,
    coalesce(sum(order_amount), 0)::decimal(30, 2) as valid_amount
from (select batch_no, count(*) as input_rows from raw_orders group by all)
left join $clean_orders using (batch_no)
group by batch_no, input_rows
