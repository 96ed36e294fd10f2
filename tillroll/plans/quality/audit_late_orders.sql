SELECT date_trunc('month', created_at)::DATE AS order_month, file_month,
       date_diff('month', order_month, file_month)::INTEGER AS months_late, count(*) AS order_rows,
       sum(unit_price * quantity)::DOUBLE AS total_amount,
       sum(count(*)) OVER (PARTITION BY order_month ORDER BY file_month)
           / sum(count(*)) OVER (PARTITION BY order_month) AS arrived_share
FROM shop_orders
WHERE created_at IS NOT NULL
GROUP BY order_month, file_month
