SELECT date_trunc('month', created_at)::DATE AS order_month, upper(trim(state, ' ')) AS state,
       upper(trim(payment_method, ' ')) AS payment_method, count(*) AS legitimate_rows,
       count(*) FILTER (NOT approved) AS declined_rows,
       declined_rows / legitimate_rows AS decline_rate,
       coalesce(sum(unit_price * quantity) FILTER (NOT approved), 0)::DOUBLE AS declined_amount
FROM shop_orders JOIN shop_payments USING (order_id)
WHERE year(created_at) = 2025 AND NOT fraud_check.is_fraud AND approved IS NOT NULL
GROUP BY 1, 2, 3
