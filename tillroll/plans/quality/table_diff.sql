SELECT 'stored' AS side, order_id, product, unit_price::DOUBLE AS unit_price, quantity, created_at,
       state, customer_id, file_month, count(*) AS surplus
FROM (
    SELECT * FROM shop_orders
    QUALIFY order_id IS NULL OR 1 < row_number() OVER (
        PARTITION BY order_id
        ORDER BY file_month DESC, created_at DESC NULLS LAST, quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST, customer_id DESC NULLS LAST, product DESC NULLS LAST,
                 state DESC NULLS LAST
    )
)
GROUP BY ALL
