-- Daily comments with rolling sums, gaps filled.
with e as (select distinct on (id) * from app_events),
d as (select "timestamp"::date as day, count(*) as comments from e where "type" = 'comment' group by 1),
days as (select unnest(generate_series(min(day), max(day), interval 1 day))::date as day from d),
f as (select days.day, coalesce(d.comments, 0) as comments from days left join d on days.day = d.day)
select day, comments,
       sum(comments) over (order by day rows between 3 preceding and current row) as rolling_4,
       avg(comments) over (order by day rows between 23 preceding and current row) as rolling_avg_24
from f
