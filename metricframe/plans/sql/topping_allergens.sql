-- Allergens derived from toppings.
with lines as (select distinct on (order_id, item_number) * from pizza_lines)
select order_id, item_number,
  case when pizza_toppings is null then null else
    list_sort(list_distinct(flatten(list_transform(pizza_toppings, lambda t:
      case t when 'Mozzarella' then ['Dairy'] when 'Pepperoni' then ['Pork']
             when 'Vodka sauce' then ['Dairy', 'Alcohol'] else []::varchar[] end))))
  end as derived_allergens
from lines
