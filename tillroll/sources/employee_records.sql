-- The employee records read permissively.
SELECT CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+')
            THEN try_cast(fields[1] AS BIGINT) END AS employee_id,
       fields[2] AS name,
       fields[3] AS role,
       CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]{1,16}(\.[0-9]{1,2})?')
            THEN try_cast(fields[4] AS DECIMAL(18, 2)) END AS salary,
       fields[5] AS bonus_code,
       CASE WHEN regexp_full_match(fields[5], ' *[+-]?[0-9]+ *')
            THEN try_cast(fields[5] AS BIGINT) END AS code_number,
       fields[1] AS id_text
FROM csv_lines
WHERE source_table = 'employee_csv_lines' AND is_record
