SELECT order_id, state, payment_method, (unit_price * quantity)::DOUBLE AS total_amount, created_at,
       processed_at
FROM shop_orders JOIN shop_payments USING (order_id)
WHERE NOT approved AND NOT fraud_check.is_fraud
  AND processed_at BETWEEN created_at - INTERVAL 1 DAY AND created_at + INTERVAL 30 DAY
