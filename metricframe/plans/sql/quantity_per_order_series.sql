-- Quantity per order for the twelve complete months before 2025-12-15.
with lines as (select distinct on (order_id, item_number) * from pizza_lines),
months as (select unnest(generate_series(date '2024-12-01', date '2025-11-01', interval 1 month))::date as month),
m as (select date_trunc('month', "timestamp")::date as month, sum(quantity) / nullif(count(distinct order_id), 0) as quantity_per_order
      from lines where "timestamp" >= timestamp '2024-12-01' and "timestamp" < timestamp '2025-12-01' group by 1)
select months.month, m.quantity_per_order from months left join m on months.month = m.month
