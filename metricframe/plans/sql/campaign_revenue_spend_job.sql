-- Attributed revenue and spend per campaign and order month.
with lines as (select distinct on (order_id, item_number) * from pizza_lines),
ot as (select order_id, arg_min_null("timestamp", item_number) as order_timestamp,
              sum(item_price) as total_order_value from lines group by 1),
counts as (select campaign as campaign_id, count(*) as n from touchpoints where campaign is not null group by 1),
cost as (select t.touchpoint_id, c.total_budget / n.n as cost_per_touchpoint
         from touchpoints t join counts n on t.campaign = n.campaign_id join ad_campaigns c on c.campaign_id = n.campaign_id),
rows_ as (select t.campaign as campaign_id, date_trunc('month', ot.order_timestamp)::date as month,
                 a.touchpoint_id, ot.total_order_value * a.attribution_share as revenue, cost.cost_per_touchpoint
          from attributions a left join ot on a.order_id = ot.order_id
          left join touchpoints t on a.touchpoint_id = t.touchpoint_id
          left join cost on a.touchpoint_id = cost.touchpoint_id),
once as (select campaign_id, month, sum(c) as spend_once
         from (select distinct campaign_id, month, touchpoint_id, cost_per_touchpoint as c from rows_) d group by 1, 2)
select r.campaign_id, r.month, count(*) as attribution_rows, sum(revenue) as attributed_revenue,
       sum(cost_per_touchpoint) as spend_as_written, max(o.spend_once) as spend_once
from rows_ r left join once o on r.campaign_id is not distinct from o.campaign_id and r.month is not distinct from o.month
group by 1, 2
