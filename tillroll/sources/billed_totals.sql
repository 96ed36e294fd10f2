-- Per order id, the greatest total among the rows that arrived last.
SELECT order_id, max(unit_price * quantity) AS order_total
FROM (
    SELECT * FROM shop_orders
    WHERE order_id IS NOT NULL
    QUALIFY file_month = max(file_month) OVER (PARTITION BY order_id)
)
GROUP BY order_id
