-- Monthly revenue by top three pizza types plus Other.
with lines as (select distinct on (order_id, item_number) * from pizza_lines),
ranked as (select pizza_type, true as kept from lines group by pizza_type
           order by sum(item_price) desc, pizza_type asc nulls last limit 3),
labelled as (select l.*, case when r.kept then l.pizza_type else 'Other' end as series, r.kept is null as is_other
             from lines l left join ranked r on l.pizza_type is not distinct from r.pizza_type)
select date_trunc('month', "timestamp")::date as month, series, is_other,
       sum(item_price) as revenue, count(distinct customer_id) as customers
from labelled group by 1, 2, 3
