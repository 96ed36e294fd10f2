-- The customer records read permissively, and whether each is malformed.
SELECT file_name, line_no,
       CASE WHEN json_type(document, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.id' AS BIGINT) END AS customer_id,
       CASE WHEN json_type(document, '$.nome') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN document ->> '$.nome' END AS name,
       CASE WHEN regexp_full_match(document ->> '$.data_nasc', '\d{4}-\d\d-\d\d')
            THEN try_cast(document ->> '$.data_nasc' AS DATE) END AS birth_date,
       CASE WHEN json_type(document, '$.cpf') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN document ->> '$.cpf' END AS tax_id,
       CASE WHEN json_type(document, '$.email') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN document ->> '$.email' END AS email,
       CASE WHEN json_type(document, '$.interesses') = 'ARRAY'
             AND NOT list_has_any(json_type(document, '$.interesses[*]'),
                                  ['BOOLEAN', 'ARRAY', 'OBJECT'])
            THEN document ->> '$.interesses[*]' END AS interests,
       CASE WHEN json_type(document, '$.carteira_investimentos') = 'OBJECT'
             AND NOT list_has_any(json_type(document, '$.carteira_investimentos.*'),
                                  ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
            THEN try_cast(json_extract(document, '$.carteira_investimentos')
                          AS MAP(VARCHAR, DECIMAL(18, 2))) END AS portfolio,
       document IS NULL
           OR customer_id IS NULL AND (document ->> '$.id') IS NOT NULL
           OR name IS NULL AND (document ->> '$.nome') IS NOT NULL
           OR birth_date IS NULL AND (document ->> '$.data_nasc') IS NOT NULL
           OR tax_id IS NULL AND (document ->> '$.cpf') IS NOT NULL
           OR email IS NULL AND (document ->> '$.email') IS NOT NULL
           OR interests IS NULL AND (document ->> '$.interesses') IS NOT NULL
           OR portfolio IS NULL AND (document ->> '$.carteira_investimentos') IS NOT NULL
           AS malformed
FROM json_lines
WHERE source_table = 'customer_json_lines' AND is_record
