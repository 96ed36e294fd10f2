SELECT order_id, customer_id, created_at,
       count(*) OVER last_hour AS orders_1h,
       count(*) OVER last_day AS orders_24h,
       coalesce(sum(unit_price * quantity) OVER last_day, 0)::DOUBLE AS amount_24h,
       max(created_at) OVER earlier AS previous_order_at
FROM shop_orders
WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
WINDOW last_hour AS (PARTITION BY customer_id ORDER BY epoch_us(created_at)
                     RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
       last_day AS (PARTITION BY customer_id ORDER BY epoch_us(created_at)
                    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY customer_id ORDER BY epoch_us(created_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
