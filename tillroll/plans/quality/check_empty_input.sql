SELECT source_table, file_name, count(*) AS line_count, count(*) FILTER (is_record) AS record_count,
       record_count = 0 AS is_empty
FROM (
    SELECT source_table, file_name, is_record FROM csv_lines
    UNION ALL
    SELECT source_table, file_name, is_record FROM json_lines
)
GROUP BY source_table, file_name
