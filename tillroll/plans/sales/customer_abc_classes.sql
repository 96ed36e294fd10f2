SELECT customer_id, total::DOUBLE AS total_amount,
       running::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (running - total) * 100 < whole * 80 THEN 'A'
            WHEN (running - total) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(total) OVER (ORDER BY place) AS running, sum(total) OVER () AS whole
    FROM ranked_totals
    WHERE customer_id IS NOT NULL AND total > 0
)
