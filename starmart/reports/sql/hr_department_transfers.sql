-- Consecutive assignments of one employee in different departments.
WITH posts AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY start_date, department_id) AS step
    FROM (
        SELECT DISTINCT employee_id, department_id, start_date
        FROM erp_department_history h
        JOIN erp_employee e USING (employee_id)
        JOIN erp_department d USING (department_id)
        WHERE start_date IS NOT NULL
    )
)
SELECT a.department_id AS from_department_id, b.department_id AS to_department_id,
       CAST(year(b.start_date) AS INTEGER) AS transfer_year, count(*) AS transfer_count,
       count(DISTINCT a.employee_id) AS employee_count, avg(b.start_date - a.start_date) AS mean_days_before
FROM posts a JOIN posts b ON b.employee_id = a.employee_id AND b.step = a.step + 1
WHERE a.department_id <> b.department_id
GROUP BY ALL
