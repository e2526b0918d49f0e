-- Null count per raw column.
select 'order_id' as column_name, count(*) filter (where "order_id" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'item_number' as column_name, count(*) filter (where "item_number" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'timestamp' as column_name, count(*) filter (where "timestamp" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'customer_id' as column_name, count(*) filter (where "customer_id" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'pizza_shape' as column_name, count(*) filter (where "pizza_shape" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'pizza_size' as column_name, count(*) filter (where "pizza_size" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'pizza_type' as column_name, count(*) filter (where "pizza_type" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'pizza_toppings' as column_name, count(*) filter (where "pizza_toppings" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'price' as column_name, count(*) filter (where "price" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'item_price' as column_name, count(*) filter (where "item_price" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'quantity' as column_name, count(*) filter (where "quantity" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'payment_method' as column_name, count(*) filter (where "payment_method" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'delivery' as column_name, count(*) filter (where "delivery" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'type' as column_name, count(*) filter (where "type" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'loyalty_status' as column_name, count(*) filter (where "loyalty_status" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'discount_code' as column_name, count(*) filter (where "discount_code" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'feedback_rating' as column_name, count(*) filter (where "feedback_rating" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'delivery_time' as column_name, count(*) filter (where "delivery_time" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'preparation_time' as column_name, count(*) filter (where "preparation_time" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'allergens' as column_name, count(*) filter (where "allergens" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'special_request' as column_name, count(*) filter (where "special_request" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'referral_source' as column_name, count(*) filter (where "referral_source" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'cook_id' as column_name, count(*) filter (where "cook_id" is null) as null_count, count(*) as row_count from pizza_lines
union all
select 'location_id' as column_name, count(*) filter (where "location_id" is null) as null_count, count(*) as row_count from pizza_lines
