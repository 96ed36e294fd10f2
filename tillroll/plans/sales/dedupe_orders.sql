SELECT * REPLACE (unit_price::DOUBLE AS unit_price),
       count(*) OVER same_id AS row_count,
       count(DISTINCT (product, o.unit_price, quantity, created_at, state, customer_id))
           OVER same_id AS version_count
FROM shop_orders o
WHERE order_id IS NOT NULL
WINDOW same_id AS (PARTITION BY order_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY file_month DESC, created_at DESC NULLS LAST, quantity DESC NULLS LAST,
             o.unit_price DESC NULLS LAST, customer_id DESC NULLS LAST, product DESC NULLS LAST,
             state DESC NULLS LAST
)
