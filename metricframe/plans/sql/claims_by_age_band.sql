-- November 2025 claims by five-year age band, empty bands shown.
with lines as (select distinct on (ClaimDetailID) * from claim_lines),
l as (select l.ClaimID, cast(floor(p.age / 5) * 5 as bigint) as age_band
      from lines l join claims c on l.ClaimID = c.ClaimID
      left join patients p on l.PatientID = p.patient_id
      where c.DateOfService >= date '2025-11-01' and c.DateOfService < date '2025-12-01'),
c as (select age_band, count(distinct ClaimID) as claims from l group by 1),
total as (select count(distinct ClaimID) as n from l),
spine as (select unnest(generate_series(min(age_band), max(age_band), 5)) as age_band from c where age_band is not null),
f as (select s.age_band, coalesce(c.claims, 0) as claims from spine s left join c on s.age_band = c.age_band
      union all select age_band, claims from c where age_band is null)
select age_band, claims, coalesce(claims / nullif((select n from total), 0), 0.0) as share from f
