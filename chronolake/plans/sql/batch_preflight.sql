-- Whether Silver applies each batch. A batch is stale if it clashes with an earlier one that was applied.
with recursive winners as $latest_version, clashes as (
    select later.batch_no, list(distinct earlier.batch_no) as clashes_with
    from winners later join winners earlier using (entity, business_key)
    where earlier.batch_no < later.batch_no and (
        later.updated_at < earlier.updated_at
        or later.updated_at = earlier.updated_at and later.fingerprint != earlier.fingerprint
    )
    group by all
), queue as materialized (
    select
        batch_no, row_number() over (order by batch_no) as turn, coalesce(clashes_with, []) as clashes_with,
        batch_no in (select batch_no from $version_conflicts) as conflicting
    from (select distinct batch_no from $raw_keys) left join clashes using (batch_no)
), progress as (
    select 0::bigint as turn, []::bigint[] as applied
    union all
    select queue.turn, if(conflicting or list_has_any(applied, clashes_with), applied, list_append(applied, batch_no))
    from progress join queue on queue.turn = progress.turn + 1
)
select batch_no, case when conflicting then 'conflict' when batch_no in applied
    then 'applied' else 'stale' end as status
from queue join progress using (turn)
