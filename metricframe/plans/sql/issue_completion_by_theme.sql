-- Issues completed in 2025 by closing month and theme, bots excluded.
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
i as (select * from flat where "type" = 'issue' and state = 'closed' and state_reason = 'completed'
      and (author is null or not ends_with(author, '[bot]'))
      and closed_at >= timestamptz '2025-01-01 00:00:00+00' and closed_at < timestamptz '2026-01-01 00:00:00+00'),
months as (select unnest(generate_series(date '2025-01-01', date '2025-12-01', interval 1 month))::date as month),
m as (select date_trunc('month', closed_at)::date as month, count(*) filter (where is_bug) as bug,
             count(*) filter (where is_enhancement) as enhancement, count(*) filter (where is_tech_debt) as tech_debt
      from i group by 1),
f as (select months.month, coalesce(bug, 0) as bug, coalesce(enhancement, 0) as enhancement,
             coalesce(tech_debt, 0) as tech_debt from months left join m on months.month = m.month)
select month, 'bug' as theme, bug as closed from f
union all select month, 'enhancement', enhancement from f
union all select month, 'tech_debt', tech_debt from f
