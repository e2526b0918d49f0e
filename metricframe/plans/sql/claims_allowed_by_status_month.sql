-- Monthly allowed amount by status series.
with lines as (select distinct on (ClaimDetailID) * from claim_lines),
sl as (select l.*, c.Status from lines l left join claims c on l.ClaimID = c.ClaimID)
select date_trunc('month', ServiceDate)::date as month,
       case when Status in ('Paid', 'Unpaid', 'Rejected') then Status else 'Other' end as series,
       sum(AllowedAmount) as allowed_amount, count(*) as claim_lines
from sl group by 1, 2
