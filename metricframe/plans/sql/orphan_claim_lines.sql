-- Distinct lines whose claim is unknown.
with lines as (select distinct on (ClaimDetailID) * from claim_lines)
select * from lines l where not exists (select 1 from claims c where c.ClaimID = l.ClaimID)
