with aged as (
  select PayorName, AllowedAmount, SubmissionDate, date '2025-12-15' - SubmissionDate as age
  from claims where Status = 'Unpaid' and SubmissionDate <= date '2025-12-15')
select PayorName,
       case when age <= 30 then '0-30' when age <= 60 then '31-60' when age <= 90 then '61-90'
            when age <= 120 then '91-120' else 'over 120' end as age_bucket,
       count(*) as claims, sum(AllowedAmount) as allowed_amount, min(SubmissionDate) as oldest_submission,
       sum(AllowedAmount) / nullif(sum(sum(AllowedAmount)) over (partition by PayorName), 0) as share
from aged group by 1, 2
