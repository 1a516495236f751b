with ingests as materialized $ingest_live_sources,
    landed as (select batch_no from ingests where status = 'committed'),
    raw_customers as materialized (from $csv_source semi join landed using (batch_no)),
    raw_orders as materialized (from $paged_api_source semi join landed using (batch_no)),
    raw_products as materialized (select *, unnest((select list(batch_no) from landed)) as batch_no
        from $database_snapshot_source)
select
    ingests.batch_no, if(ingests.status = 'failed', 'ingest_failed', runs.status) as status,
    coalesce(history_rows, 0) as history_rows, coalesce(current_customers, 0) as current_customers,
    coalesce(fact_rows, 0) as fact_rows, coalesce(unmatched_facts, 0) as unmatched_facts,
    coalesce(revenue, 0)::decimal(30, 2) as revenue
from ingests asof left join $apply_batches runs on runs.batch_no <= ingests.batch_no
