SELECT upper(trim(payment_method, ' ')) AS payment_method,
       (sign(paid) * ((abs(paid) * 200 + total) // (total * 2)))::BIGINT AS paid_percent,
       count(*) AS payments, sum(total) / 100 AS order_amount, sum(paid) / 100 AS paid_amount,
       sum(total - paid) / 100 AS discount_amount
FROM (
    SELECT payment_method, (paid_amount * 100)::HUGEINT AS paid,
           (order_total * 100)::HUGEINT AS total
    FROM distinct_payments JOIN billed_totals USING (order_id)
    WHERE approved AND paid_amount IS NOT NULL AND order_total > 0
)
GROUP BY 1, 2
