-- The HR fact after two runs that know an assignment by employee, department and start.
WITH runs AS (
    SELECT 1 AS load_run, max(modified_date) AS latest_modified_date
    FROM erp_employee WHERE modified_date < TIMESTAMP '2014-01-01'
    UNION ALL
    SELECT 2, max(modified_date) FROM erp_employee
), offered AS (
    SELECT department_id, employee_id, start_date, h.end_date AS source_end,
           coalesce(h.end_date, CAST(latest_modified_date AS DATE)) AS end_date,
           latest_modified_date, birth_date, load_run
    FROM erp_department_history h JOIN erp_employee e USING (employee_id) JOIN erp_department USING (department_id)
    JOIN runs ON load_run = 2 OR greatest(h.modified_date, e.modified_date) < TIMESTAMP '2014-01-01'
    WHERE start_date IS NOT NULL
)
SELECT row_number() OVER (ORDER BY load_run, employee_id, department_id, start_date, end_date) AS fact_id,
       department_id, employee_id, start_date, end_date, latest_modified_date, birth_date,
       CAST((end_date - start_date) / 365.0 AS DECIMAL(5, 1)) AS years_worked,
       CAST(year(latest_modified_date) - year(birth_date) AS INTEGER) AS age, load_run
FROM offered later
ANTI JOIN offered earlier
       ON earlier.load_run < later.load_run AND earlier.employee_id = later.employee_id
      AND earlier.department_id = later.department_id AND earlier.start_date = later.start_date
