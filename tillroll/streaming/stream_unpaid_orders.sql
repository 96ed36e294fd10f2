SELECT *
FROM (
    SELECT order_id, min(created_at) AS created_at, min(created_at) + INTERVAL 72 HOUR AS due_at
    FROM shop_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
) o
WHERE due_at < (SELECT max(processed_at) FROM shop_payments)
  AND NOT EXISTS (
      SELECT 1 FROM shop_payments p
      WHERE p.order_id = o.order_id AND approved AND processed_at <= due_at
  )
