WITH days AS (
    SELECT upper(trim(payment_method, ' ')) AS method, processed_at::DATE AS paid_on,
           count(*) AS tries, count(*) FILTER (NOT approved) AS refusals,
           sum(paid_amount) FILTER (NOT approved AND NOT fraud_check.is_fraud) AS lost,
           tries >= 5 AND refusals * 2 > tries AS down
    FROM distinct_payments
    WHERE processed_at IS NOT NULL AND approved IS NOT NULL
    GROUP BY 1, 2
), bad_days AS (
    SELECT *, paid_on - lag(paid_on) OVER (PARTITION BY method ORDER BY paid_on) > 1 AS after_break
    FROM days
    WHERE down
), runs AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY method ORDER BY paid_on) AS breaks
    FROM bad_days
)
SELECT method AS payment_method, min(paid_on) AS first_day, max(paid_on) AS last_day,
       sum(tries)::BIGINT AS attempts, sum(refusals)::BIGINT AS declined,
       coalesce(sum(lost), 0)::DOUBLE AS legitimate_amount,
       (SELECT sum(refusals) / sum(tries) FROM days
        WHERE NOT down AND days.method IS NOT DISTINCT FROM runs.method) AS usual_decline_rate
FROM runs
GROUP BY method, breaks
