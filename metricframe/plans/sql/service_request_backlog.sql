with months as (
  select unnest(generate_series(date_trunc('month', min(created_date)), date_trunc('month', max(created_date)), interval 1 month))::date as month
  from service_requests)
select agency_name, month,
       count(*) filter (where date_trunc('month', created_date) = month) as opened,
       count(*) filter (where date_trunc('month', closed_date) = month) as closed,
       count(*) filter (where created_date < month + interval 1 month and coalesce(closed_date >= month + interval 1 month, true)) as open_at_end,
       avg((epoch_us(month + interval 1 month) - epoch_us(created_date)) / 86400000000.0)
         filter (where created_date < month + interval 1 month and coalesce(closed_date >= month + interval 1 month, true)) as avg_open_days
from service_requests cross join months group by 1, 2
