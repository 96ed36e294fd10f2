-- The payment records read permissively, with the keys whose values don't fit.
SELECT file_name, document,
       CASE WHEN json_type(document, '$.id_pedido') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN document ->> '$.id_pedido' END AS order_id,
       CASE WHEN json_type(document, '$.forma_pagamento')
                 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN document ->> '$.forma_pagamento' END AS payment_method,
       CASE WHEN json_type(document, '$.valor_pagamento') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> '$.valor_pagamento' AS DECIMAL(18, 2)) END AS paid_amount,
       CASE WHEN json_type(document, '$.status') = 'BOOLEAN'
            THEN try_cast(document ->> '$.status' AS BOOLEAN) END AS approved,
       CASE WHEN regexp_full_match(document ->> '$.data_processamento',
                                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(document ->> '$.data_processamento' AS TIMESTAMP) END AS processed_at,
       CASE WHEN json_type(document, '$.avaliacao_fraude.fraude') = 'BOOLEAN'
            THEN try_cast(document ->> '$.avaliacao_fraude.fraude' AS BOOLEAN) END AS is_fraud,
       CASE WHEN json_type(document, '$.avaliacao_fraude.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(document ->> '$.avaliacao_fraude.score' AS DOUBLE) END AS score,
       [json_key FOR json_key IN [
           if(order_id IS NULL AND (document ->> '$.id_pedido') IS NOT NULL, 'id_pedido', NULL),
           if(payment_method IS NULL AND (document ->> '$.forma_pagamento') IS NOT NULL,
              'forma_pagamento', NULL),
           if(paid_amount IS NULL AND (document ->> '$.valor_pagamento') IS NOT NULL,
              'valor_pagamento', NULL),
           if(approved IS NULL AND (document ->> '$.status') IS NOT NULL, 'status', NULL),
           if(processed_at IS NULL AND (document ->> '$.data_processamento') IS NOT NULL,
              'data_processamento', NULL),
           if(json_type(document, '$.avaliacao_fraude') NOT IN ('OBJECT', 'NULL')
              OR is_fraud IS NULL AND (document ->> '$.avaliacao_fraude.fraude') IS NOT NULL
              OR score IS NULL AND (document ->> '$.avaliacao_fraude.score') IS NOT NULL,
              'avaliacao_fraude', NULL)
       ] IF json_key IS NOT NULL] AS unfit_keys
FROM json_lines
WHERE source_table = 'payment_json_lines' AND is_record
