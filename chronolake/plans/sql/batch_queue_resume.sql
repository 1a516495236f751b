with applied as (select batch_no from $batch_preflight where status = 'applied')
select * from $history_of_applied_batches
