-- Monthly customers and revenue per customer as series.
with lines as (select distinct on (order_id, item_number) * from pizza_lines),
m as (select date_trunc('month', "timestamp")::date as month, count(distinct customer_id)::double as customers,
             sum(item_price) / nullif(count(distinct customer_id), 0) as revenue_per_customer
      from lines group by 1)
select month, 'customers' as measure, customers as value from m
union all select month, 'revenue_per_customer', revenue_per_customer from m
