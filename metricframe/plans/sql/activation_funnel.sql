-- Comment activation funnel for cohorts after 2020.
with e as (select distinct on (id) * from app_events),
u as (select user_id, count(*) filter (where "type" = 'comment') as cc,
             year(min("timestamp") filter (where "type" = 'comment')) as cy,
             coalesce(bool_or("type" = 'story'), false) as hs
      from e where user_id is not null group by 1),
k as (select * from u where cc >= 1 and cy > 2020),
s as (select 'First Comment' as stage_name, 1 as required_min_count, count(*) filter (where cc >= 1) as users from k
      union all select 'Second Comment', 2, count(*) filter (where cc >= 2) from k
      union all select 'Third Comment', 3, count(*) filter (where cc >= 3) from k)
select stage_name, cast(required_min_count as integer) as required_min_count, users,
       users - lag(users) over w as fall_off,
       (users - lag(users) over w) / nullif(lag(users) over w, 0) as fall_off_rate,
       users / first_value(users) over w as conversion
from s window w as (order by required_min_count)
