with counts as (
  select tenant, 'sales' as table_name, count(*) as n from grocery_sales group by 1
  union all select tenant, 'products', count(*) from grocery_products group by 1
  union all select tenant, 'stores', count(*) from grocery_stores group by 1)
select t.tenant, n.table_name, coalesce(c.n, 0) as rows
from (select distinct tenant from counts) t cross join (values ('sales'), ('products'), ('stores')) n(table_name)
left join counts c on c.tenant is not distinct from t.tenant and c.table_name = n.table_name
