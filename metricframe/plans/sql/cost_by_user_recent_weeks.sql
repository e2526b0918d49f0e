-- Weekly cost, 2025-09-15 to 2025-12-15, by top six users plus Other with empty weeks.
with j as (select *, total_bytes_billed / power(1024, 4) * 6.25 as cost, total_bytes_billed * 1e-9 as gb,
               total_slot_ms / 3600000.0 as slot_hours, error_result is not null as is_error,
               trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0)::bigint as duration_seconds
        from (select distinct on (job_id) * from query_jobs)),
k as (select * from j where creation_time >= timestamptz '2025-09-15 00:00:00+00'
                        and creation_time < timestamptz '2025-12-15 00:00:00+00'),
r as (select user_email, true as kept from k group by 1
      order by sum(cost) desc nulls last, user_email asc nulls last limit 6),
l as (select k.*, case when r.kept then k.user_email else 'Other' end as series
      from k left join r on k.user_email is not distinct from r.user_email),
w as (select date_trunc('week', creation_time)::date as week, series, count(*) as jobs, sum(cost) as total_compute_cost
      from l group by 1, 2),
weeks as (select unnest(generate_series(min(week), max(week), interval 7 day))::date as week from w),
s as (select distinct series from w)
select weeks.week, s.series, coalesce(w.jobs, 0) as jobs, w.total_compute_cost
from weeks, s left join w on w.week = weeks.week and w.series is not distinct from s.series
