-- Lines by procedure code against status.
with lines as (select distinct on (ClaimDetailID) * from claim_lines),
sl as (select l.*, c.Status from lines l left join claims c on l.ClaimID = c.ClaimID),
c as (select CPTCode,
             count(*) filter (where Status = 'Paid') as Paid_lines,
             count(*) filter (where Status = 'Unpaid') as Unpaid_lines,
             count(*) filter (where Status = 'Rejected') as Rejected_lines,
             count(*) filter (where Status is null or Status not in ('Paid', 'Unpaid', 'Rejected')) as other_lines,
             count(*) as total_lines
      from sl group by 1)
select *, total_lines / sum(total_lines) over () as column_share from c
