SELECT DISTINCT fraud_check.score AS threshold,
       count(*) FILTER (fraud_check.is_fraud) OVER blocked AS blocked_fraud,
       count(*) FILTER (NOT fraud_check.is_fraud) OVER blocked AS blocked_legitimate,
       blocked_fraud / count(*) OVER blocked AS fraud_precision,
       blocked_fraud / nullif(count(*) FILTER (fraud_check.is_fraud) OVER (), 0) AS fraud_recall,
       coalesce(sum(paid_amount) FILTER (NOT fraud_check.is_fraud) OVER blocked, 0)::DOUBLE
           AS legitimate_amount
FROM distinct_payments
WHERE fraud_check.is_fraud IS NOT NULL AND fraud_check.score BETWEEN 0 AND 1
WINDOW blocked AS (ORDER BY fraud_check.score DESC)
