select *, 1 as runs, true as in_turn from $apply_batches
