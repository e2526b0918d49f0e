-- Even split of each campaign budget over its touchpoints.
with counts as (select campaign as campaign_id, count(*) as touchpoint_count from touchpoints
                where campaign is not null group by 1),
per as (select c.campaign_id, n.touchpoint_count, c.total_budget / n.touchpoint_count as cost_per_touchpoint
        from ad_campaigns c join counts n on c.campaign_id = n.campaign_id)
select t.touchpoint_id, p.campaign_id, p.touchpoint_count, p.cost_per_touchpoint
from touchpoints t left join per p on t.campaign = p.campaign_id
