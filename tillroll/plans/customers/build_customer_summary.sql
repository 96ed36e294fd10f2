WITH ordered AS (
    SELECT customer_id, count(*) AS orders, sum(unit_price * quantity) AS total,
           min(created_at) AS first_order_at, max(created_at) AS last_order_at
    FROM shop_orders
    GROUP BY customer_id
), favourites AS (
    SELECT customer_id, upper(product) AS top_product
    FROM shop_orders
    WHERE product IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, top_product) = 1
), settled AS (
    SELECT customer_id, sum(paid_amount) FILTER (approved) AS paid,
           count(*) FILTER (NOT approved) AS declined
    FROM shop_payments
    JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) USING (order_id)
    GROUP BY customer_id
)
SELECT customer_id, coalesce(orders, 0) AS order_rows, coalesce(total, 0)::DOUBLE AS total_amount,
       first_order_at, last_order_at, top_product, coalesce(paid, 0)::DOUBLE AS paid_amount,
       coalesce(declined, 0) AS declined_rows
FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
LEFT JOIN ordered USING (customer_id)
LEFT JOIN favourites USING (customer_id)
LEFT JOIN settled USING (customer_id)
