with lines as (select distinct on (order_id, item_number) * from pizza_lines),
orders as (
  select order_id, arg_min("timestamp", item_number) as order_timestamp,
         arg_min(customer_id, item_number) filter (where customer_id is not null) as customer_id, sum(item_price) as total_order_value
  from lines group by 1),
touched as (
  select o.order_id, t.*, row_number() over (partition by o.order_id order by t.interaction_timestamp desc, t.touchpoint_id desc) as n
  from orders o join touchpoints t on t.customer_id = o.customer_id and t.interaction_timestamp <= o.order_timestamp)
select o.*, t.touchpoint_id, t.interaction_timestamp, t.source, t.medium, t.campaign as campaign_id
from orders o left join touched t on t.order_id = o.order_id and t.n = 1
