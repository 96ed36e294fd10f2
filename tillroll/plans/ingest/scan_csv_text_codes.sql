SELECT employee_id, name, role, salary::DOUBLE AS salary, bonus_code FROM employee_records
