WITH members AS (
    SELECT customer_id, unit_price * quantity AS total,
           date_trunc('month', created_at)::DATE AS order_month,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(total)::DOUBLE AS total_amount
FROM members JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
