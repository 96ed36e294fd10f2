-- Each order file, and whether its header is right.
SELECT file_name,
       bool_or(is_header AND [coalesce(lower(name), '') FOR name IN fields] = declared) AS headed
FROM csv_lines
WHERE source_table = 'order_csv_lines'
GROUP BY file_name
