-- Events by weekday and hour with round-time counts.
with e as (select distinct on (id) * from app_events)
select cast(dayofweek("timestamp") + 1 as integer) as day_of_week_number, lower(dayname("timestamp")) as day_of_week,
       cast(hour("timestamp") as integer) as hour, count(*) as events,
       count(*) filter (where cast("timestamp" as time) in (time '00:00:00', time '12:00:00')) as suspicious
from e group by 1, 2, 3
