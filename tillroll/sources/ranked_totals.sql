-- Every customer id's order rows, total and place.
SELECT customer_id, count(*) AS order_rows, sum(unit_price * quantity) AS total,
       row_number() OVER (ORDER BY total DESC NULLS LAST, customer_id NULLS LAST) AS place
FROM shop_orders
GROUP BY customer_id
