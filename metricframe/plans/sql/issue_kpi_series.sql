-- Yearly issue metrics, 2014 through 2025.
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
years as (select unnest(generate_series(date '2014-01-01', date '2025-01-01', interval 1 year))::date as year),
bugs_reported as (select date_trunc('year', created_at)::date as y, count(*) filter (where is_bug) as v from flat
      where created_at >= timestamptz '2014-01-01 00:00:00+00' and created_at < timestamptz '2026-01-01 00:00:00+00' group by 1),
issues_created as (select date_trunc('year', created_at)::date as y, count(*) filter (where "type" = 'issue') as v from flat
      where created_at >= timestamptz '2014-01-01 00:00:00+00' and created_at < timestamptz '2026-01-01 00:00:00+00' group by 1),
closed_issues as (select date_trunc('year', closed_at)::date as y, count(*) filter (where "type" = 'issue' and state_reason = 'completed') as v from flat
      where closed_at >= timestamptz '2014-01-01 00:00:00+00' and closed_at < timestamptz '2026-01-01 00:00:00+00' group by 1),
closed_pull_requests as (select date_trunc('year', closed_at)::date as y, count(*) filter (where "type" = 'pull request') as v from flat
      where closed_at >= timestamptz '2014-01-01 00:00:00+00' and closed_at < timestamptz '2026-01-01 00:00:00+00' group by 1)
select 'bugs_reported' as metric, years.year, coalesce(bugs_reported.v, 0) as value from years left join bugs_reported on years.year = bugs_reported.y
union all
select 'issues_created' as metric, years.year, coalesce(issues_created.v, 0) as value from years left join issues_created on years.year = issues_created.y
union all
select 'closed_issues' as metric, years.year, coalesce(closed_issues.v, 0) as value from years left join closed_issues on years.year = closed_issues.y
union all
select 'closed_pull_requests' as metric, years.year, coalesce(closed_pull_requests.v, 0) as value from years left join closed_pull_requests on years.year = closed_pull_requests.y
