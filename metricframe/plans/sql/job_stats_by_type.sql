-- Reliability and speed per job type.
with j as (select *, total_bytes_billed / power(1024, 4) * 6.25 as cost, total_bytes_billed * 1e-9 as gb,
               total_slot_ms / 3600000.0 as slot_hours, error_result is not null as is_error,
               trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0)::bigint as duration_seconds
        from (select distinct on (job_id) * from query_jobs))
select job_type, count(*) as jobs, count(*) filter (where state = 'DONE') as done,
       count(*) filter (where is_error) as errors,
       (count(*) filter (where is_error)) / count(*) as error_rate,
       avg(case when cache_hit then 1.0 when not cache_hit then 0.0 end)::double as cache_hit_rate,
       avg(duration_seconds) as avg_duration_seconds
from j group by 1
