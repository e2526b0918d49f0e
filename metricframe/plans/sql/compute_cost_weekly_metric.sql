-- Cost and GB billed for the twelve weeks before 2025-12-15.
with j as (select *, total_bytes_billed / power(1024, 4) * 6.25 as cost, total_bytes_billed * 1e-9 as gb,
               total_slot_ms / 3600000.0 as slot_hours, error_result is not null as is_error,
               trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0)::bigint as duration_seconds
        from (select distinct on (job_id) * from query_jobs)),
weeks as (select unnest(generate_series(date '2025-09-22', date '2025-12-08', interval 7 day))::date as week),
w as (select date_trunc('week', creation_time)::date as week, sum(cost) as total_compute_cost, sum(gb) as gb_billed
      from j where creation_time >= timestamptz '2025-09-22 00:00:00+00' and creation_time < timestamptz '2025-12-15 00:00:00+00'
      group by 1)
select weeks.week, w.total_compute_cost, w.gb_billed from weeks left join w on weeks.week = w.week
