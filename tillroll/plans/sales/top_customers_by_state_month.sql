WITH totals AS (
    SELECT upper(trim(state, ' ')) AS state, date_trunc('month', created_at)::DATE AS order_month,
           customer_id, sum(unit_price * quantity) AS total
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT state, order_month,
       row_number() OVER (
           PARTITION BY state, order_month ORDER BY total DESC NULLS LAST, customer_id
       )::INTEGER AS place,
       customer_id,
       (SELECT min(name) FROM shop_customers c WHERE c.customer_id = totals.customer_id) AS name,
       total::DOUBLE AS total_amount
FROM totals
QUALIFY place <= 10
