SELECT CASE grouping(order_month, state, product)
           WHEN 0 THEN 'product' WHEN 1 THEN 'state' WHEN 3 THEN 'month' ELSE 'all' END AS grain,
       order_month, state, product, count(*) AS order_rows, sum(quantity)::BIGINT AS units,
       sum(unit_price * quantity)::DOUBLE AS total_amount, count(DISTINCT customer_id) AS buyers
FROM (
    SELECT date_trunc('month', created_at)::DATE AS order_month, upper(trim(state, ' ')) AS state,
           upper(product) AS product, unit_price, quantity, customer_id
    FROM shop_orders
)
GROUP BY ROLLUP (order_month, state, product)
