SELECT customer_id, sum(unit_price * quantity)::DOUBLE AS total_amount
FROM shop_orders
GROUP BY customer_id
