-- One fact per assignment, from its most recently saved history row.
WITH winners AS (
    SELECT employee_id, department_id, start_date,
           coalesce(h.end_date, (SELECT CAST(max(modified_date) AS DATE) FROM erp_employee)) AS end_date,
           h.end_date IS NULL AS is_open,
           if(min(h.modified_date) OVER assignment < TIMESTAMP '2014-01-01', 1, 2) AS first_run
    FROM erp_department_history h JOIN erp_employee e USING (employee_id) JOIN erp_department USING (department_id)
    WHERE start_date IS NOT NULL
    WINDOW assignment AS (PARTITION BY employee_id, department_id, start_date)
    QUALIFY row_number() OVER (assignment ORDER BY h.modified_date DESC, h.end_date DESC NULLS LAST) = 1
)
SELECT row_number() OVER (ORDER BY first_run, employee_id, department_id, start_date) AS fact_id,
       employee_id, department_id, start_date, end_date, is_open,
       CAST((end_date - start_date) / 365.0 AS DECIMAL(5, 1)) AS years_worked, first_run
FROM winners
