-- Every line of both CSV tables with its fields, quotes undone and empty fields null.
SELECT source_table, file_name, line_no, line,
       line_no = 1 AND trim(line, ' ') <> '' AS is_header,
       line_no <> 1 AND trim(line, ' ') <> '' AS is_record,
       [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN raw_fields] AS fields,
       declared
FROM (
    SELECT 'order_csv_lines' AS source_table, *,
           regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS raw_fields,
           ['id_pedido', 'produto', 'valor_unitario', 'quantidade', 'data_criacao', 'uf',
            'id_cliente'] AS declared
    FROM order_csv_lines
    UNION ALL
    SELECT 'employee_csv_lines', *,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           ['id', 'nome', 'cargo', 'salario', 'cod_bonus']
    FROM employee_csv_lines
)
