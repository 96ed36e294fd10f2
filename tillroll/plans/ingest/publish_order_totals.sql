SELECT * REPLACE (unit_price::DOUBLE AS unit_price),
       (shop_orders.unit_price * quantity)::DOUBLE AS total_amount
FROM shop_orders
