-- Product dimension: one row per (type, shape, size, unit price).
select distinct md5(pizza_type || '|' || pizza_shape || '|' || pizza_size) as id,
       pizza_size, pizza_shape, pizza_type, price
from pizza_lines
