-- Distinct customers who ever ordered.
select count(distinct customer_id) as customers from pizza_lines
