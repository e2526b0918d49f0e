-- Spend per user and month.
with j as (select *, total_bytes_billed / power(1024, 4) * 6.25 as cost, total_bytes_billed * 1e-9 as gb,
               total_slot_ms / 3600000.0 as slot_hours, error_result is not null as is_error,
               trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0)::bigint as duration_seconds
        from (select distinct on (job_id) * from query_jobs))
select user_email, date_trunc('month', creation_time)::date as month, count(*) as jobs,
       sum(cost) as total_compute_cost, sum(gb) as gb_billed, sum(slot_hours) as slot_hours,
       count(*) filter (where is_error) as errors, avg(duration_seconds) as avg_duration_seconds
from j group by 1, 2
