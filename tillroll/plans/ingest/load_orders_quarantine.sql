SELECT file_name, line_no, line, if(headed, fault, 'wrong_header') AS reason
FROM order_records JOIN order_files USING (file_name)
WHERE reason IS NOT NULL
