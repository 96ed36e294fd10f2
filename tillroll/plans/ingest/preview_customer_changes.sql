WITH winners AS (
    SELECT * FROM customer_records
    WHERE NOT malformed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
), cells AS (
    SELECT unnest(['name', 'birth_date', 'tax_id', 'email', 'interests', 'portfolio'])
               AS column_name,
           unnest([s.name, s.birth_date::VARCHAR, s.tax_id, s.email, s.interests::VARCHAR,
                   list_sort(map_entries(s.portfolio))::VARCHAR]) AS was,
           unnest([w.name, w.birth_date::VARCHAR, w.tax_id, w.email, w.interests::VARCHAR,
                   list_sort(map_entries(w.portfolio))::VARCHAR]) AS becomes
    FROM shop_customers s JOIN winners w USING (customer_id)
)
SELECT column_name, count(*) AS compared_rows, count(*) FILTER (was <> becomes) AS changed_rows,
       count(was) FILTER (becomes IS NULL) AS emptied_rows,
       count(becomes) FILTER (was IS NULL) AS filled_rows
FROM cells
GROUP BY column_name
