SELECT months.file_month,
       row_number() OVER (
           PARTITION BY months.file_month
           ORDER BY sum(unit_price * quantity) DESC NULLS LAST, customer_id NULLS LAST
       )::INTEGER AS place,
       customer_id, sum(unit_price * quantity)::DOUBLE AS total_amount
FROM (SELECT DISTINCT file_month FROM shop_orders) months
JOIN shop_orders ON shop_orders.file_month <= months.file_month
GROUP BY months.file_month, customer_id
QUALIFY place <= 10
