WITH declines AS (
    SELECT order_id, min(processed_at) AS declined_at
    FROM distinct_payments
    WHERE order_id IS NOT NULL AND processed_at IS NOT NULL
      AND NOT approved AND NOT fraud_check.is_fraud
    GROUP BY order_id
), outcomes AS (
    SELECT order_id, declined_at,
           min(processed_at) FILTER (approved AND processed_at > declined_at) AS recovered_at
    FROM declines JOIN distinct_payments USING (order_id)
    GROUP BY order_id, declined_at
)
SELECT order_id, declined_at, recovered_at,
       min(payment_method) FILTER (approved AND processed_at = recovered_at) AS recovery_method,
       count(*) FILTER (NOT approved AND processed_at > declined_at
                        AND (recovered_at IS NULL OR processed_at < recovered_at))
           AS further_declines
FROM outcomes JOIN distinct_payments USING (order_id)
GROUP BY order_id, declined_at, recovered_at
