WITH sold AS (
    SELECT upper(product) AS product, date_trunc('month', created_at)::DATE AS order_month,
           sum(unit_price * quantity) AS amount
    FROM shop_orders
    WHERE product IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT product,
           unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE
               AS order_month
    FROM sold
    GROUP BY product
), gapless AS (
    SELECT product, order_month, coalesce(amount, 0) AS total,
           lag(total) OVER (PARTITION BY product ORDER BY order_month) AS previous
    FROM months LEFT JOIN sold USING (product, order_month)
)
SELECT product, order_month, total::DOUBLE AS total_amount,
       CASE WHEN previous > 0 THEN (total - previous)::DOUBLE / previous::DOUBLE END AS growth,
       sum(total) OVER (PARTITION BY product, year(order_month) ORDER BY order_month)::DOUBLE
           AS year_to_date
FROM gapless
