-- Customers per month and change category, 2023-12 to 2025-11.
with lines as (select distinct on (order_id, item_number) * from pizza_lines),
cm as (select customer_id, date_trunc('month', "timestamp")::date as m,
              cast(sum(cast(item_price as decimal(18,2))) as decimal(18,2)) as mrr
       from lines where "type" = 'Subscription' and customer_id is not null group by 1, 2),
b as (select customer_id, min(m) as lo, max(m) as hi from cm group by 1),
spine as (select customer_id, unnest(generate_series(lo, hi + interval 1 month, interval 1 month))::date as date_month from b),
t as (select s.customer_id, s.date_month, cast(coalesce(cm.mrr, 0) as decimal(18,2)) as mrr
      from spine s left join cm on s.customer_id = cm.customer_id and s.date_month = cm.m),
w as (select *, lag(mrr) over (partition by customer_id order by date_month) as previous_mrr,
             min(case when mrr > 0 then date_month end) over (partition by customer_id) as first_active_month,
             max(case when mrr > 0 then date_month end) over (partition by customer_id) as last_active_month
      from t),
mv as (select customer_id, date_month, mrr, previous_mrr,
       cast(mrr - coalesce(previous_mrr, 0) as decimal(18,2)) as mrr_change,
       first_active_month, last_active_month, mrr > 0 as is_active,
       date_month = first_active_month as is_first_month, date_month = last_active_month as is_last_month,
       case when previous_mrr is null then 'new'
            when previous_mrr > 0 and mrr = 0 then 'churn'
            when previous_mrr = 0 and mrr > 0 then 'reactivation'
            when mrr > previous_mrr then 'upgrade'
            when mrr < previous_mrr then 'downgrade' end as change_category,
       case when previous_mrr is null then null else least(mrr, previous_mrr) end as renewal_amount
from w)
select date_month, change_category, count(distinct customer_id) as customers
from mv where date_month >= date '2023-12-01' and date_month < date '2025-12-01'
  and change_category in ('new', 'upgrade', 'downgrade', 'churn', 'reactivation')
group by 1, 2
