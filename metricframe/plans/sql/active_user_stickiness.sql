-- Distinct users of the last 1, 7 and 30 days, counted from the events for every day.
with seen as (select distinct user_id, "timestamp"::date as day from app_events where user_id is not null),
days as (select unnest(generate_series((select min(day) from seen), (select max(day) from seen), interval 1 day))::date as day),
counts as (select d.day, count(distinct user_id) filter (where s.day = d.day) as daily_users,
                  count(distinct user_id) filter (where s.day > d.day - 7) as weekly_users, count(distinct user_id) as monthly_users
           from days d left join seen s on s.day between d.day - 29 and d.day group by 1)
select *, daily_users / nullif(monthly_users, 0)::double as stickiness from counts
