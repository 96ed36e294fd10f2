SELECT order_id, customer_id, state, created_at, (unit_price * quantity)::DOUBLE AS total_amount,
       payment_method, paid_amount::DOUBLE AS paid_amount, approved, processed_at,
       fraud_check.is_fraud
FROM shop_orders JOIN shop_payments USING (order_id)
