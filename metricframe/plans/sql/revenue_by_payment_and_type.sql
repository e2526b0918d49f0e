-- Monthly revenue by order type and top six payment methods plus Other.
with lines as (select distinct on (order_id, item_number) * from pizza_lines),
r as (select payment_method, true as kept from lines group by 1
      order by sum(item_price) desc nulls last, payment_method asc nulls last limit 6),
l as (select l.*, case when r.kept then l.payment_method else 'Other' end as series, r.kept is null as is_other
      from lines l left join r on l.payment_method is not distinct from r.payment_method)
select date_trunc('month', "timestamp")::date as month, "type" as facet, series, is_other,
       sum(item_price) as revenue, count(distinct customer_id) as customers,
       sum(item_price) / nullif(count(distinct customer_id), 0) as revenue_per_customer
from l group by 1, 2, 3, 4
