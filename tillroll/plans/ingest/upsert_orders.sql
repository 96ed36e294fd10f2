WITH winners AS (
    SELECT order_id, product, unit_price, quantity, created_at, state, customer_id
    FROM order_records JOIN order_files USING (file_name)
    WHERE headed AND fault IS NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * REPLACE (unit_price::DOUBLE AS unit_price)
FROM (
    SELECT *,
           if(order_id IN (SELECT order_id FROM shop_orders), 'replaced', 'inserted')
               AS merge_action
    FROM winners
    UNION ALL
    SELECT * EXCLUDE (file_month), 'kept' FROM shop_orders ANTI JOIN winners USING (order_id)
)
