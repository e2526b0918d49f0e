with q as (
  select s.tenant, t.store_state, date_trunc('quarter', s.date)::date as quarter, sum(s.sales_quantity)::bigint as quantity_sold,
         sum(s.sales_quantity * p.unit_price_dollars) as revenue
  from grocery_sales s
  join grocery_products p on p.product_id = s.product_id and p.tenant = s.tenant
  join grocery_stores t on t.store_id = s.store_id and t.tenant = s.tenant
  group by all)
select *, sum(revenue) over (partition by tenant, store_state order by quarter) as revenue_to_date from q
