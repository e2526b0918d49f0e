-- Latest update time and distinct issues.
select max(cast(updated_at as timestamptz)) as latest_updated_at, count(distinct number) as issues from issue_records
