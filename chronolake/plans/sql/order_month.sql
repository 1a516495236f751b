-- The first day of the UTC month of `ordered_at`.
date_trunc('month', timezone('UTC', ordered_at))::date
