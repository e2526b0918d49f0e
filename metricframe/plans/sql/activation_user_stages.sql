with users as (
  select user_id, count(*) filter (where "type" = 'comment') as comment_count, bool_or("type" = 'story') as story,
         year(min("timestamp") filter (where "type" = 'comment')) as cohort_year
  from (select distinct on (id) * from app_events) where user_id is not null group by 1)
select user_id as username, cohort_year,
       case when length(user_id) > 10 then 'Long Username' else 'Short Username' end as cohort_name_length, comment_count, stage_name,
       case when story then 'Posted Story' else 'No Story' end as has_story, (comment_count >= least_comments)::int as in_stage
from users, (values ('First Comment', 1), ('Second Comment', 2), ('Third Comment', 3)) s(stage_name, least_comments)
where comment_count >= 1 and cohort_year > 2020
