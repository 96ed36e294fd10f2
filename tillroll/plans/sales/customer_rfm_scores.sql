WITH figures AS (
    SELECT customer_id, max(created_at)::DATE AS last_day, count(*) AS order_rows,
           coalesce(sum(unit_price * quantity), 0) AS total, count(*) OVER () AS customers
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, (max(last_day) OVER () - last_day)::INTEGER AS recency_days, order_rows,
       total::DOUBLE AS total_amount,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // customers)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_rows) - 1) // customers)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total) - 1) // customers)::INTEGER AS monetary_score
FROM figures
