-- Line keys carried by more than one row.
select order_id, item_number, count(*) as occurrences
from pizza_lines
where order_id is not null and item_number is not null
group by order_id, item_number
having count(*) > 1
