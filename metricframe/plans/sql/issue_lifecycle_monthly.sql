-- Monthly lifecycle measures, bots excluded.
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
  from lb)
select date_trunc('month', created_at)::date as month,
       count(*) filter (where "type" = 'issue') as issues,
       count(*) filter (where "type" = 'pull request') as pull_requests,
       count(*) filter (where is_bug) as bugs, count(*) filter (where is_enhancement) as enhancements,
       count(*) filter (where is_tech_debt) as tech_debt, sum(comments) as comments,
       sum(reactions_count) as reactions,
       avg(date_diff('day', created_at::date, closed_at::date)) filter (where closed_at is not null) as avg_days_to_close,
       (count(*) filter (where state = 'closed')) / count(*) as perc_closed,
       avg(date_diff('day', created_at::date, date '2025-12-15')) as avg_age_days
from flat where author is null or not ends_with(author, '[bot]')
group by 1
