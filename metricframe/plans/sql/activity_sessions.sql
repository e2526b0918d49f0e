-- Visits: runs of one user's events with gaps of 30 minutes at most.
with e as (select distinct on (id) * from app_events where user_id is not null),
g as (select *, coalesce("timestamp" > lag("timestamp") over w + interval 30 minute, true)::int as starts from e window w as (partition by user_id order by "timestamp", id)),
v as (select *, sum(starts) over (partition by user_id order by "timestamp", id) as visit from g),
s as (select user_id, visit, min("timestamp") as session_start, max("timestamp") as session_end, count(*) as events,
             count(*) filter (where "type" = 'comment') as comments, count(*) filter (where "type" = 'story') as stories from v group by 1, 2)
select user_id, session_start, session_end, events, comments, stories,
       date_diff('microsecond', lag(session_end) over (partition by user_id order by visit), session_start) / 3.6e9 as hours_since_previous
from s
