SELECT * REPLACE (unit_price::DOUBLE AS unit_price) FROM shop_orders WHERE year(created_at) = 2025
