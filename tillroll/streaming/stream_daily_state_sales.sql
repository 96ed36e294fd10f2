SELECT created_at::DATE AS order_day, upper(trim(state, ' ')) AS state,
       count(*) FILTER (NOT late) AS order_rows,
       coalesce(sum(unit_price * quantity) FILTER (NOT late), 0)::DOUBLE AS total_amount,
       count(*) FILTER (late) AS too_late_rows
FROM (SELECT *, date_diff('month', created_at::DATE, file_month) >= 2 AS late FROM shop_orders)
WHERE created_at IS NOT NULL
GROUP BY 1, 2
