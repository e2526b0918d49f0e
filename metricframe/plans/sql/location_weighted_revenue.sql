-- Quantity and unit-price revenue per location.
with lines as (select distinct on (order_id, item_number) * from pizza_lines)
select location_id, sum(quantity) as quantity, sum(price * quantity) as revenue, count(*) as lines
from lines group by 1
