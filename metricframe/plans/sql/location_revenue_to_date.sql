-- Monthly and quarter-to-date revenue per location.
with lines as (select distinct on (order_id, item_number) * from pizza_lines),
m as (select location_id, date_trunc('month', "timestamp")::date as month, sum(item_price) as revenue
      from lines group by 1, 2)
select location_id, date_trunc('quarter', month)::date as quarter, month, revenue,
       sum(revenue) over (partition by location_id, date_trunc('quarter', month) order by month
                          rows between unbounded preceding and current row) as revenue_to_date
from m
