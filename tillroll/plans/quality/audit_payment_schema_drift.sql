WITH names AS (
    SELECT ['id_pedido', 'forma_pagamento', 'valor_pagamento', 'status', 'data_processamento',
            'avaliacao_fraude'] AS declared_keys
), file_keys AS (
    SELECT DISTINCT file_name, unnest(list_concat(declared_keys, json_keys(document))) AS json_key,
           declared_keys
    FROM json_lines, names
    WHERE source_table = 'payment_json_lines'
)
SELECT file_name, json_key, list_contains(declared_keys, json_key) AS declared,
       count(json_extract_string(document, '$."' || json_key || '"')) AS value_count,
       count(document) - value_count AS null_count,
       CASE WHEN declared THEN count(*) FILTER (list_contains(unfit_keys, json_key)) END
           AS unfit_count
FROM file_keys LEFT JOIN payment_records USING (file_name)
GROUP BY file_name, json_key, declared_keys
