SELECT order_id, product, unit_price::DOUBLE AS unit_price, quantity, created_at, state, customer_id
FROM order_records
