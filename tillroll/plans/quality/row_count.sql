SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'shop_payments', count(*) FROM shop_payments
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
