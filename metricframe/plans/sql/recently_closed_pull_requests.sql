-- The hundred latest non-draft pull requests closed in 2025.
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
t as (select * from flat where "type" = 'pull request' and state = 'closed' and draft is distinct from true
        and closed_at >= timestamptz '2025-01-01 00:00:00+00' and closed_at < timestamptz '2026-01-01 00:00:00+00'
      order by closed_at desc, issue_number asc limit 100)
select cast(row_number() over (order by closed_at desc, issue_number asc) as integer) as rank,
       issue_number, title, url, author, assignee, labels, comments, reactions_count, closed_at
from t
