-- Full job cost attributed to every referenced table.
with j as (select *, total_bytes_billed / power(1024, 4) * 6.25 as cost, total_bytes_billed * 1e-9 as gb,
               total_slot_ms / 3600000.0 as slot_hours, error_result is not null as is_error,
               trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0)::bigint as duration_seconds
        from (select distinct on (job_id) * from query_jobs)),
e as (select cost, unnest(referenced_tables) as t from j)
select t.project_id || '.' || t.dataset_id || '.' || t.table_id as table_name, count(*) as jobs,
       sum(cost) as total_compute_cost
from e group by 1
