SELECT order_id, payment_method, paid_amount::DOUBLE AS paid_amount, approved, processed_at,
       fraud_check.is_fraud, fraud_check.score, min(file_month) AS first_file_month
FROM shop_payments
GROUP BY ALL
