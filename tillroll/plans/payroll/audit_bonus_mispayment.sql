SELECT role, count(*) AS employee_rows, coalesce(sum(salary), 0)::DOUBLE AS salary_total,
       count(*) FILTER (bonus_code = '101') AS entitled_rows,
       count(*) FILTER (bonus_code <> '101' AND code_number = 101) AS wrong_rows,
       coalesce(sum(salary * 0.5) FILTER (bonus_code = '101'), 0)::DOUBLE AS bonus_due,
       coalesce(sum(salary * 0.5) FILTER (bonus_code <> '101' AND code_number = 101), 0)::DOUBLE
           AS bonus_overpaid
FROM employee_records
GROUP BY role
