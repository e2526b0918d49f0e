-- Weekly cost by top six statement types plus Other.
with j as (select *, total_bytes_billed / power(1024, 4) * 6.25 as cost, total_bytes_billed * 1e-9 as gb,
               total_slot_ms / 3600000.0 as slot_hours, error_result is not null as is_error,
               trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0)::bigint as duration_seconds
        from (select distinct on (job_id) * from query_jobs)),
r as (select statement_type, true as kept from j group by 1
      order by sum(cost) desc nulls last, statement_type asc nulls last limit 6),
l as (select j.*, case when r.kept then j.statement_type else 'Other' end as series, r.kept is null as is_other
      from j left join r on j.statement_type is not distinct from r.statement_type)
select date_trunc('week', creation_time)::date as week, series, is_other,
       sum(cost) as total_compute_cost, count(*) as jobs
from l group by 1, 2, 3
