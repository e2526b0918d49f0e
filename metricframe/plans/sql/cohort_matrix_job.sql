-- Distinct active users by yearly cohort and month offset.
with e as (select distinct on (id) * from app_events),
um as (select distinct user_id, date_trunc('month', "timestamp")::date as m from e where user_id is not null),
pu as (select user_id, min(m) as f, max(m) as l from um group by 1),
c as (select cast(year(pu.f) as varchar) as cohort_year,
             case when (year(um.m) * 12 + month(um.m)) - (year(pu.f) * 12 + month(pu.f)) < 10
                  then cast((year(um.m) * 12 + month(um.m)) - (year(pu.f) * 12 + month(pu.f)) as varchar)
                  else 'Other' end as "offset",
             count(distinct um.user_id) as active_users
      from um join pu on um.user_id = pu.user_id group by 1, 2)
select *, active_users / max(active_users) over (partition by cohort_year) as share_of_row_max from c
