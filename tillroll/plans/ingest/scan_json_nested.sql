SELECT order_id, payment_method, paid_amount::DOUBLE AS paid_amount, approved, processed_at,
       fraud_check.is_fraud, fraud_check.score
FROM shop_payments
