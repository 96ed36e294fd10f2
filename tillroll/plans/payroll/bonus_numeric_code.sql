SELECT employee_id, name, role, e.salary::DOUBLE AS salary, code_number AS bonus_code,
       if(code_number = 101, e.salary * 0.5, 0)::DOUBLE AS bonus_amount
FROM employee_records e
