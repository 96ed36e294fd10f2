SELECT source_table, file_name,
       CASE WHEN len(found) = 0 THEN 'no_header'
            WHEN found = declared THEN 'ok'
            WHEN list_sort(found) = list_sort(declared) THEN 'reordered'
            ELSE 'different' END AS verdict,
       len([name FOR name IN declared IF NOT list_contains(found, name)])::INTEGER
           AS missing_columns,
       len([name FOR name IN found IF NOT list_contains(declared, name)])::INTEGER AS extra_columns
FROM (
    SELECT source_table, file_name, declared,
           coalesce(max([coalesce(lower(name), '') FOR name IN fields]) FILTER (is_header), [])
               AS found
    FROM csv_lines
    GROUP BY ALL
)
