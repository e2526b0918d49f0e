-- Yearly revenue by top five types (facet) and top six sizes (series).
with lines as (select distinct on (order_id, item_number) * from pizza_lines),
f as (select pizza_type from lines group by 1 order by sum(item_price) desc, pizza_type asc nulls last limit 5),
s as (select pizza_size from lines group by 1 order by sum(item_price) desc, pizza_size asc nulls last limit 6)
select cast(year("timestamp") as integer) as year, l.pizza_type as facet, l.pizza_size as series,
       sum(item_price) as revenue, count(distinct customer_id) as customers
from lines l
where exists (select 1 from f where f.pizza_type is not distinct from l.pizza_type)
  and exists (select 1 from s where s.pizza_size is not distinct from l.pizza_size)
group by 1, 2, 3
