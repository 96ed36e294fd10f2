WITH flagged AS (
    SELECT customer_id, created_at, unit_price * quantity AS total,
           created_at - lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at)
               > INTERVAL 30 MINUTE AS after_pause
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY created_at)
                  AS pauses
    FROM flagged
)
SELECT customer_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS order_rows, sum(total)::DOUBLE AS total_amount
FROM numbered
GROUP BY customer_id, pauses
