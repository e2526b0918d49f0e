-- Top five companions of every product by receipts with both.
with bought as (select distinct tenant, transaction_id, product_id from grocery_sales where sales_quantity > 0),
n as (select tenant, product_id, count(*) as n from bought group by all),
t as (select tenant, count(distinct transaction_id) as n from bought group by all),
pairs as (select a.tenant, a.product_id, b.product_id as companion_id, count(*) as together
          from bought a join bought b on a.tenant = b.tenant and a.transaction_id = b.transaction_id and a.product_id <> b.product_id group by all),
ranked as (select *, row_number() over (partition by tenant, product_id order by together desc, companion_id) as rank from pairs)
select r.tenant, r.product_id, r.rank::integer as rank, companion_id, together as receipts_together, together * t.n / (a.n * b.n)::double as lift
from ranked r join t using (tenant) join n a on a.tenant = r.tenant and a.product_id = r.product_id
join n b on b.tenant = r.tenant and b.product_id = r.companion_id
where rank <= 5
