SELECT order_id, payment_method, paid_amount::DOUBLE AS paid_amount, approved, processed_at,
       file_month, fraud_check.is_fraud, fraud_check.score
FROM shop_payments
WHERE NOT approved AND NOT fraud_check.is_fraud
