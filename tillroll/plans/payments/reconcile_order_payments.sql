WITH received AS (
    SELECT order_id, count(*) AS tries, bool_or(approved) AS any_approved,
           sum(paid_amount) FILTER (approved) AS paid
    FROM distinct_payments
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, b.order_total::DOUBLE AS order_total, coalesce(tries, 0) AS attempts,
       coalesce(paid, 0)::DOUBLE AS paid_amount,
       (coalesce(paid, 0) - b.order_total)::DOUBLE AS difference,
       CASE WHEN b.order_id IS NULL THEN 'no_order'
            WHEN tries IS NULL THEN 'no_payment'
            WHEN any_approved IS NOT TRUE THEN 'not_approved'
            WHEN b.order_total IS NULL THEN 'unknown_total'
            WHEN difference < 0 THEN 'paid_less'
            WHEN difference = 0 THEN 'paid_exactly'
            ELSE 'paid_more' END AS status
FROM billed_totals b FULL JOIN received USING (order_id)
