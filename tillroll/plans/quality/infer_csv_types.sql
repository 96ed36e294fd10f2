WITH cells AS (
    SELECT source_table, file_name, is_header, is_record,
           generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS written
    FROM csv_lines
), types AS (
    SELECT source_table, file_name, column_no,
           CASE WHEN bool_and(regexp_full_match(written, '[+-]?[0-9]+')
                              AND try_cast(written AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(written, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
                WHEN bool_and(
                    regexp_full_match(written,
                                      '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                    AND try_cast(written AS TIMESTAMP) IS NOT NULL) THEN 'timestamp' END AS found
    FROM cells
    WHERE is_record AND written IS NOT NULL
    GROUP BY source_table, column_no, ROLLUP (file_name)
)
SELECT source_table, file_name, column_no, written AS column_name,
       coalesce(own.found, 'string') AS file_type, coalesce(folder.found, 'string') AS folder_type
FROM cells
LEFT JOIN types own USING (source_table, file_name, column_no)
LEFT JOIN (SELECT * EXCLUDE (file_name) FROM types WHERE file_name IS NULL) folder
    USING (source_table, column_no)
WHERE is_header
