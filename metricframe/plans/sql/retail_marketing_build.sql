-- Row counts of the tables the retail and marketing build writes.
select 'sales' as table_name, count(*) as rows from (select distinct order_id, item_number from pizza_lines)
union all select 'orders', count(distinct order_id) from pizza_lines
union all select 'products', count(*) from (select distinct pizza_type, pizza_shape, pizza_size, price from pizza_lines)
union all select 'customers', count(distinct customer_id) from pizza_lines
union all select 'touchpoints', count(*) from touchpoints
union all select 'campaigns', count(*) from ad_campaigns
union all select 'marketing_attribution', count(*) from attributions
