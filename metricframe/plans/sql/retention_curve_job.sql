-- Cohort retention computed per user and calendar month (brute force).
with e as (select distinct on (id) * from app_events),
um as (select distinct user_id, date_trunc('month', "timestamp")::date as m from e where user_id is not null),
pu as (select user_id, min(m) as f, max(m) as l from um group by 1),
cal as (select unnest(generate_series((select min(m) from um), (select max(m) from um), interval 1 month))::date as m),
grid as (select pu.user_id, pu.f, pu.l, cal.m from pu join cal on cal.m >= pu.f),
flags as (select g.f, (year(g.m) * 12 + month(g.m)) - (year(g.f) * 12 + month(g.f)) as k,
                 case when um.user_id is not null then 1.0 else 0.0 end as active,
                 case when g.m <= g.l then 1.0 else 0.0 end as unb
          from grid g left join um on um.user_id = g.user_id and um.m = g.m)
select f as cohort_month, cast(k as integer) as month_number, count(*) as users,
       avg(active)::double as active_retention, avg(unb)::double as unbounded_retention
from flags group by 1, 2
