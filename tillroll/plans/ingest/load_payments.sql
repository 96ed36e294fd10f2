SELECT file_name, order_id, payment_method, paid_amount::DOUBLE AS paid_amount, approved,
       processed_at, is_fraud, score, document IS NULL OR len(unfit_keys) > 0 AS malformed
FROM payment_records
