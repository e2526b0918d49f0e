-- Funnel by user-name length segment.
with e as (select distinct on (id) * from app_events),
u as (select user_id, count(*) filter (where "type" = 'comment') as cc,
             year(min("timestamp") filter (where "type" = 'comment')) as cy,
             coalesce(bool_or("type" = 'story'), false) as hs
      from e where user_id is not null group by 1),
k as (select * from u where cc >= 1 and cy > 2020),
l as (select *, case when length(user_id) > 10 then 'Long Username' else 'Short Username' end as name_length_segment from k),
s as (select name_length_segment, 'First Comment' as stage_name, count(*) filter (where cc >= 1) as users from l group by 1
      union all select name_length_segment, 'Second Comment', count(*) filter (where cc >= 2) from l group by 1
      union all select name_length_segment, 'Third Comment', count(*) filter (where cc >= 3) from l group by 1)
select name_length_segment, stage_name, users, users / sum(users) over (partition by stage_name) as share_of_stage
from s
