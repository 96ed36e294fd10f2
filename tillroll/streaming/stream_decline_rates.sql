SELECT time_bucket(INTERVAL 6 HOUR, processed_at) - to_hours(hours_back) AS window_start,
       upper(trim(payment_method, ' ')) AS payment_method, count(*) AS payments,
       count(*) FILTER (NOT approved) AS declined, declined / payments AS decline_rate,
       payments >= 5 AND declined * 2 > payments AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM shop_payments)
WHERE processed_at IS NOT NULL AND approved IS NOT NULL
GROUP BY 1, 2
