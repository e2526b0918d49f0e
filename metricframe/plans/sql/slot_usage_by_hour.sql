with runs as (
  select epoch_us(start_time) as s, epoch_us(end_time) as e, total_slot_ms as ms
  from (select distinct on (job_id) * from query_jobs)
  where start_time is not null and end_time is not null and total_slot_ms is not null),
hours as (select *, unnest(range(s // 3600000000, greatest(s, e - 1) // 3600000000 + 1)) as h from runs)
select make_timestamp(h * 3600000000) as hour, count(*) as jobs,
       sum(case when e > s then ms * (least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000))::double / (e - s) else ms end) / 3600000 as slots
from hours group by h
