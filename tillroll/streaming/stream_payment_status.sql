SELECT order_id,
       CASE bool_or(approved) FILTER (processed_at = last_processed_at)
           WHEN true THEN 'approved' WHEN false THEN 'declined' ELSE 'unknown' END AS status,
       last_processed_at, count(DISTINCT processed_at) AS attempts,
       coalesce(bool_or(fraud_check.is_fraud), false) AS ever_fraud
FROM (
    SELECT *, max(processed_at) OVER (PARTITION BY order_id) AS last_processed_at
    FROM shop_payments
    WHERE order_id IS NOT NULL AND processed_at IS NOT NULL
)
GROUP BY order_id, last_processed_at
