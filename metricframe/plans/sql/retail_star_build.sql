-- Sales-lines fact from distinct lines.
with lines as (select distinct on (order_id, item_number) * from pizza_lines)
select md5(cast(order_id as varchar) || '_' || cast(item_number as varchar)) as item_id,
       order_id, item_number,
       md5(pizza_type || '|' || pizza_shape || '|' || pizza_size) as product_id,
       customer_id, quantity, cast(item_price as decimal(18,3)) as item_price, "timestamp"
from lines
