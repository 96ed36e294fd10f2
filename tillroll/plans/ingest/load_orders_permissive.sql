SELECT file_name, order_id, product, unit_price::DOUBLE AS unit_price, quantity, created_at, state,
       customer_id, fault IS NOT NULL AS malformed
FROM order_records
