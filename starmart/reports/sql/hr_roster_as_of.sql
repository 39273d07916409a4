-- Each employee's most recent post on the reporting date.
SELECT employee_id, department_id, name AS department_name, job_title, start_date,
       CAST((DATE '2014-12-26' - start_date) / 365.0 AS DECIMAL(5, 1)) AS years_in_post,
       CAST(2014 - year(birth_date) AS INTEGER) AS age
FROM erp_department_history h JOIN erp_employee e USING (employee_id) JOIN erp_department d USING (department_id)
WHERE DATE '2014-12-26' BETWEEN start_date AND coalesce(end_date, DATE '2014-12-26')
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, department_id) = 1
