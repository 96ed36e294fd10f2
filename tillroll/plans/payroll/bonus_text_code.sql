SELECT employee_id, name, role, e.salary::DOUBLE AS salary, bonus_code,
       if(bonus_code = '101', e.salary * 0.5, 0)::DOUBLE AS bonus_amount
FROM employee_records e
