-- Lines, claims and allowed amount per procedure code.
with lines as (select distinct on (ClaimDetailID) * from claim_lines),
c as (select CPTCode, arg_min_null(ServiceDescription, ClaimDetailID) as ServiceDescription, count(*) as claim_lines,
             count(distinct ClaimID) as claims, sum(AllowedAmount) as allowed_amount from lines group by 1)
select *, claim_lines / sum(claim_lines) over () as share from c
