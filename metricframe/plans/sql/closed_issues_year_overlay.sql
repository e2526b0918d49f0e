-- Closed issues by month with years overlaid on 2025.
with r as (select *, cast(updated_at as timestamptz) as u from issue_records),
l as (select * from r qualify row_number() over (partition by number order by u desc) = 1),
lb as (select *, array_to_string(list_transform(labels, lambda x: x.name), ', ') as lbl from l),
flat as (
  select number as issue_number, case when pull_request is null then 'issue' else 'pull request' end as "type",
         state, state_reason, title, html_url as url, cast(created_at as timestamptz) as created_at,
         u as updated_at, cast(closed_at as timestamptz) as closed_at, "user".login as author,
         author_association, assignee.login as assignee, body,
         contains(lbl, 'bug') as is_bug, contains(lbl, 'enhancement') as is_enhancement,
         contains(lbl, 'tech_debt') as is_tech_debt, comments, active_lock_reason, draft,
         performed_via_github_app, reactions.total_count as reactions_count, locked, lbl as labels,
         milestone.title as milestone
  from lb),
c as (select closed_at, cast(year(closed_at) as integer) as closed_year,
             closed_at + to_years(2025 - year(closed_at)) as aligned
      from flat where "type" = 'issue' and closed_at is not null)
select closed_year, date_trunc('month', aligned)::date as aligned_month, count(*) as closed from c group by 1, 2
