-- Distinct claims by status with share.
with lines as (select distinct on (ClaimDetailID) * from claim_lines),
sl as (select l.*, c.Status from lines l left join claims c on l.ClaimID = c.ClaimID)
select Status, count(distinct ClaimID) as claims,
       count(distinct ClaimID) / (select count(distinct ClaimID) from sl) as share
from sl group by 1
