WITH codes AS (
    SELECT 'employee_id' AS column_name, id_text AS code FROM employee_records
    UNION ALL SELECT 'bonus_code', bonus_code FROM employee_records
    UNION ALL SELECT 'tax_id', nullif(tax_id, '') FROM shop_customers
    UNION ALL SELECT unnest(['employee_id', 'bonus_code', 'tax_id']), NULL
), numbered AS (
    SELECT *,
           CASE WHEN regexp_full_match(code, ' *[+-]?[0-9]+ *') THEN try_cast(code AS BIGINT) END
               AS number,
           count(DISTINCT code) OVER (PARTITION BY column_name, number) AS spellings
    FROM codes
)
SELECT column_name, count(code) AS value_count, count(number) AS numeric_count,
       count(*) FILTER (code <> number::VARCHAR) AS altered_count,
       count(DISTINCT number) FILTER (spellings > 1) AS collision_count
FROM numbered
GROUP BY column_name
