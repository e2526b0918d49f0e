-- Claims and paid amount for November 2025 against October 2025.
with m as (select date_trunc('month', DateOfService)::date as month, count(distinct ClaimID) as claims,
                  sum(ActualPaidAmount) filter (where Status = 'Paid') as paid_amount
           from claims where DateOfService >= date '2025-10-01' and DateOfService < date '2025-12-01' group by 1),
v as (select
        coalesce(max(claims) filter (where month = date '2025-11-01'), 0)::double as c_value,
        coalesce(max(claims) filter (where month = date '2025-10-01'), 0)::double as c_prev,
        max(paid_amount) filter (where month = date '2025-11-01') as p_value,
        max(paid_amount) filter (where month = date '2025-10-01') as p_prev
      from m)
select 'claims' as measure, date '2025-11-01' as month, c_value as value, c_prev as previous, c_value - c_prev as change from v
union all
select 'paid_amount', date '2025-11-01', p_value, p_prev, p_value - p_prev from v
