-- Monthly stories with change, gaps filled.
with e as (select distinct on (id) * from app_events),
d as (select date_trunc('month', "timestamp")::date as month, count(*) as stories from e where "type" = 'story' group by 1),
months as (select unnest(generate_series(min(month), max(month), interval 1 month))::date as month from d),
f as (select months.month, coalesce(d.stories, 0) as stories from months left join d on months.month = d.month)
select month, stories, stories - lag(stories) over w as change,
       (stories - lag(stories) over w) / nullif(lag(stories) over w, 0) as pct_change
from f window w as (order by month)
