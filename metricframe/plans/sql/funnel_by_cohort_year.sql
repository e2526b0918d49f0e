-- Funnel by the three largest cohorts plus Other.
with e as (select distinct on (id) * from app_events),
u as (select user_id, count(*) filter (where "type" = 'comment') as cc,
             year(min("timestamp") filter (where "type" = 'comment')) as cy,
             coalesce(bool_or("type" = 'story'), false) as hs
      from e where user_id is not null group by 1),
k as (select * from u where cc >= 1 and cy > 2020),
r as (select cy, true as kept from k group by cy order by count(*) desc, cy desc nulls last limit 3),
l as (select k.*, case when r.kept then cast(k.cy as varchar) else 'Other' end as series
      from k left join r on k.cy = r.cy),
s as (select series, 'First Comment' as stage_name, 1 as mc, count(*) filter (where cc >= 1) as users from l group by 1
      union all select series, 'Second Comment', 2, count(*) filter (where cc >= 2) from l group by 1
      union all select series, 'Third Comment', 3, count(*) filter (where cc >= 3) from l group by 1)
select series, stage_name, users, users / max(case when mc = 1 then users end) over (partition by series) as conversion
from s
