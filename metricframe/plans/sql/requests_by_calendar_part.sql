with parts as (
  select *, unnest([{'p': 'year', 'v': year(created_date)}, {'p': 'month', 'v': month(created_date)},
                    {'p': 'day_of_month', 'v': day(created_date)}, {'p': 'day_of_week', 'v': dayofweek(created_date) + 1},
                    {'p': 'hour', 'v': hour(created_date)}]) as x
  from service_requests)
select agency_name, location_type, x.p as calendar_part, x.v::int as part_value, count(*) as requests,
       avg((epoch_us(closed_date) - epoch_us(created_date)) / 86400e6) as avg_days_to_close,
       count(*) filter (where strftime(created_date, '%H:%M:%S') in ('00:00:00', '12:00:00')) as suspicious_created,
       count(*) filter (where strftime(closed_date, '%H:%M:%S') in ('00:00:00', '12:00:00')) as suspicious_closed
from parts group by all
