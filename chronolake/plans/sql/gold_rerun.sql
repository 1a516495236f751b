with dimension as (from stored_history)
select * from $facts_of_dimension
