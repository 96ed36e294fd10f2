SELECT CASE WHEN birth_date <= DATE '2026-04-01'
            THEN (year(age(DATE '2026-04-01', birth_date)) // 10 * 10)::INTEGER END AS age_band,
       holding.key AS asset, count(*) AS holdings, sum(holding.value)::DOUBLE AS total_amount,
       median(holding.value::DECIMAL(24, 4))::DOUBLE AS median_amount
FROM (SELECT birth_date, unnest(map_entries(portfolio)) AS holding FROM shop_customers)
WHERE holding.value IS NOT NULL
GROUP BY 1, 2
