-- The orders after a round trip through CSV, which can't tell an empty text from null.
SELECT nullif(order_id, '') AS order_id, nullif(product, '') AS product,
       unit_price::DOUBLE AS unit_price, quantity, created_at, nullif(state, '') AS state,
       customer_id
FROM shop_orders
