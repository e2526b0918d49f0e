-- Revenue by month of first order and months since, over the order headers.
with lines as (select distinct on (order_id, item_number) * from pizza_lines),
orders as (
  select order_id as id,
    first("timestamp" order by item_number) as "timestamp",
    first(payment_method order by item_number) as payment_method,
    first(delivery order by item_number) as delivery,
    first("type" order by item_number) as "type",
    first(customer_id order by item_number) filter (where customer_id is not null) as customer_id,
    sum(item_price) as total_order_value,
    first(loyalty_status order by item_number) filter (where loyalty_status is not null) as loyalty_status,
    first(discount_code order by item_number) filter (where discount_code is not null) as discount_code,
    first(feedback_rating order by item_number) filter (where feedback_rating is not null) as feedback_rating,
    first(delivery_time order by item_number) filter (where delivery_time is not null) as delivery_time,
    first(preparation_time order by item_number) filter (where preparation_time is not null) as preparation_time,
    first(special_request order by item_number) filter (where special_request is not null) as special_request,
    first(referral_source order by item_number) filter (where referral_source is not null) as referral_source,
    first(cook_id order by item_number) filter (where cook_id is not null) as cook_id,
    first(location_id order by item_number) filter (where location_id is not null) as location_id
  from lines group by order_id),
o as (select customer_id, date_trunc('month', "timestamp")::date as m, total_order_value as v from orders where customer_id is not null),
f as (select customer_id, min(m) as c from o group by 1),
cells as (select c, (year(m) * 12 + month(m)) - (year(c) * 12 + month(c)) as k, count(distinct customer_id) as buyers, sum(v) as revenue from o join f using (customer_id) group by 1, 2),
size as (select c, count(*) as customers from f group by 1),
spine as (select c, customers, unnest(range((select year(max(m)) * 12 + month(max(m)) from o) - (year(c) * 12 + month(c)) + 1)) as k from size)
select c as cohort_month, k::integer as month_number, customers, coalesce(buyers, 0) as buyers, coalesce(revenue, 0) as revenue,
       sum(coalesce(revenue, 0)) over (partition by c order by k) / customers as cumulative_value
from spine left join cells using (c, k)
