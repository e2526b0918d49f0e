-- Attribution rows with order time and touchpoint campaign.
with ot as (select order_id, arg_min_null("timestamp", item_number) as order_timestamp
            from pizza_lines group by 1)
select a.attribution_id, a.order_id, ot.order_timestamp, a.touchpoint_id, a.attribution_share,
       a.attribution_timestamp, a.attribution_model, t.campaign as campaign_id
from attributions a
left join ot on a.order_id = ot.order_id
left join touchpoints t on a.touchpoint_id = t.touchpoint_id
