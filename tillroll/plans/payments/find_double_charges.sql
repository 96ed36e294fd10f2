SELECT order_id, p.paid_amount::DOUBLE AS paid_amount, count(DISTINCT processed_at) AS charges,
       min(processed_at) AS first_charged_at, max(processed_at) AS last_charged_at,
       (p.paid_amount * (charges - 1))::DOUBLE AS excess_amount
FROM shop_payments p
WHERE approved AND order_id IS NOT NULL AND p.paid_amount IS NOT NULL
GROUP BY order_id, p.paid_amount
HAVING charges >= 2
