SELECT row_number() OVER (
           ORDER BY o.unit_price * quantity DESC NULLS LAST, order_id NULLS LAST,
                    created_at NULLS LAST, customer_id NULLS LAST, product NULLS LAST,
                    state NULLS LAST, o.unit_price NULLS LAST, quantity NULLS LAST
       )::INTEGER AS place,
       order_id, product, o.unit_price::DOUBLE AS unit_price, quantity, created_at, state,
       customer_id, (o.unit_price * quantity)::DOUBLE AS total_amount
FROM shop_orders o
QUALIFY place <= 20
