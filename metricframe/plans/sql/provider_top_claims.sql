-- Top ten providers by distinct claims.
with p as (select ProviderID, count(distinct ClaimID) as claims,
                  count(distinct ClaimID) filter (where Status = 'Rejected') as rejected
           from claims group by 1),
t as (select * from p order by claims desc, ProviderID asc nulls last limit 10)
select cast(row_number() over (order by claims desc, ProviderID asc nulls last) as integer) as rank,
       ProviderID, claims, rejected, claims / sum(claims) over () as share
from t
