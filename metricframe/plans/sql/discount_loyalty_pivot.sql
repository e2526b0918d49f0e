-- Order revenue and count by loyalty status against listed discount codes.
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
  from lines group by order_id)
select loyalty_status,
  sum(total_order_value) filter (where discount_code = 'SUMMER21') as SUMMER21_revenue,
  count(*) filter (where discount_code = 'SUMMER21') as SUMMER21_orders,
  sum(total_order_value) filter (where discount_code = 'FIRSTORDER') as FIRSTORDER_revenue,
  count(*) filter (where discount_code = 'FIRSTORDER') as FIRSTORDER_orders,
  sum(total_order_value) filter (where discount_code = 'FREESHIP') as FREESHIP_revenue,
  count(*) filter (where discount_code = 'FREESHIP') as FREESHIP_orders,
  sum(total_order_value) filter (where discount_code is null) as none_revenue,
  count(*) filter (where discount_code is null) as none_orders
from orders
group by loyalty_status
