-- Monthly sales measures over distinct lines.
with lines as (select distinct on (order_id, item_number) * from pizza_lines)
select date_trunc('month', "timestamp")::date as month,
       sum(item_price) as revenue,
       count(distinct order_id) as orders,
       count(distinct customer_id) as customers,
       count(*) as lines,
       sum(item_price) / nullif(count(distinct customer_id), 0) as revenue_per_customer,
       sum(item_price) / nullif(count(distinct order_id), 0) as revenue_per_order,
       count(*) / nullif(count(distinct customer_id), 0) as lines_per_customer,
       sum(quantity) / nullif(count(distinct order_id), 0) as quantity_per_order,
       avg(price) as unit_price
from lines group by 1
