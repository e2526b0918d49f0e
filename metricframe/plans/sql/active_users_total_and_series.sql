-- Distinct users per week for twelve weeks and over the whole range.
with j as (select *, total_bytes_billed / power(1024, 4) * 6.25 as cost, total_bytes_billed * 1e-9 as gb,
               total_slot_ms / 3600000.0 as slot_hours, error_result is not null as is_error,
               trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0)::bigint as duration_seconds
        from (select distinct on (job_id) * from query_jobs)),
k as (select * from j where creation_time >= timestamptz '2025-09-22 00:00:00+00'
                        and creation_time < timestamptz '2025-12-15 00:00:00+00'),
weeks as (select unnest(generate_series(date '2025-09-22', date '2025-12-08', interval 7 day))::date as week),
w as (select date_trunc('week', creation_time)::date as week, count(distinct user_email) as users from k group by 1)
select weeks.week, coalesce(w.users, 0) as users from weeks left join w on weeks.week = w.week
union all
select null::date, count(distinct user_email) from k
