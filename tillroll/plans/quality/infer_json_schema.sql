WITH outer_keys AS (
    SELECT source_table, NULL::VARCHAR AS parent_key, unnest(json_keys(document)) AS json_key,
           unnest(json_extract(document, '$.*')) AS content
    FROM json_lines
), all_keys AS (
    SELECT * FROM outer_keys
    UNION ALL
    SELECT source_table, json_key, unnest(json_keys(content)), unnest(json_extract(content, '$.*'))
    FROM outer_keys
    WHERE json_type(content) = 'OBJECT'
), kinds AS (
    SELECT *, CASE json_type(content)
                  WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                  WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct'
                  WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
                  WHEN 'UBIGINT' THEN if(try_cast(content AS BIGINT) IS NULL, 'double', 'bigint')
              END AS kind
    FROM all_keys
)
SELECT source_table, parent_key, json_key,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(kind) AS value_count
FROM kinds
GROUP BY source_table, parent_key, json_key
