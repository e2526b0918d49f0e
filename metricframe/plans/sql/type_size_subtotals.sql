-- Type and size with subtotals and grand total.
with lines as (select distinct on (order_id, item_number) * from pizza_lines)
select pizza_type, pizza_size, cast(grouping(pizza_type) + grouping(pizza_size) as integer) as level,
       sum(item_price) as revenue, count(*) as lines, count(distinct customer_id) as customers
from lines group by rollup (pizza_type, pizza_size)
