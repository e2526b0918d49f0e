-- Monthly claim-line report.
with lines as (select distinct on (ClaimDetailID) * from claim_lines),
sl as (select l.*, c.Status from lines l left join claims c on l.ClaimID = c.ClaimID)
select date_trunc('month', ServiceDate)::date as month, count(*) as claim_lines,
       count(distinct ClaimID) as claims, count(distinct PatientID) as patients,
       sum(AllowedAmount) as allowed_amount, sum(ActualPaidAmount) as paid_amount,
       avg(case when Status = 'Rejected' then 1.0 else 0.0 end)::double as rejection_rate,
       sum(case when Status = 'Rejected' then AllowedAmount else 0.0 end) / nullif(sum(AllowedAmount), 0) as rejection_rate_by_dollars
from sl group by 1
