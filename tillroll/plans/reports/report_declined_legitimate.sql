SELECT nullif(state, '') AS state, payment_method, (unit_price * quantity)::DOUBLE AS total_amount,
       created_at
FROM shop_orders JOIN shop_payments USING (order_id)
WHERE year(created_at) = 2025 AND NOT approved AND NOT fraud_check.is_fraud
