with dimension as $scd2_snapshot
select * from $facts_of_dimension
