-- The HR report with every assignment stated as of the latest change to any employee.
WITH employees AS (
    SELECT employee_id, job_title, birth_date, gender
    FROM erp_employee
    WHERE coalesce(length(rtrim(job_title, ' ')), 0) <= 50
      AND coalesce(lower(rtrim(gender, ' ')) IN ('m', 'f', 'u'), true)
), departments AS (
    SELECT department_id, name AS department_name, group_name
    FROM erp_department
    WHERE coalesce(length(rtrim(name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(group_name, ' ')), 0) <= 50
), history AS (
    SELECT employee_id, department_id, start_date,
           (SELECT max(modified_date) FROM erp_employee) AS latest_modified_date,
           coalesce(end_date, (SELECT CAST(max(modified_date) AS DATE) FROM erp_employee)) AS end_date
    FROM erp_department_history
    WHERE start_date IS NOT NULL
)
SELECT row_number() OVER (ORDER BY employee_id, department_id, start_date, end_date, latest_modified_date) AS fact_id,
       employee_id, job_title, birth_date, gender, department_id, department_name, group_name, start_date, end_date,
       CAST((end_date - start_date) / 365.0 AS DECIMAL(5, 1)) AS years_worked,
       CAST(year(latest_modified_date) - year(birth_date) AS INTEGER) AS age,
       latest_modified_date
FROM history JOIN employees USING (employee_id) JOIN departments USING (department_id)
