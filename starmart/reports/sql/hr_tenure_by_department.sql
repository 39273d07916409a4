-- Counts and tenure statistics per department.
WITH departments AS (
    SELECT department_id, name AS department_name, count(*) AS assignment_count,
           count(*) FILTER (end_date IS NULL) AS open_count, count(DISTINCT employee_id) AS employee_count,
           list_sort(list(CAST((coalesce(end_date, DATE '2014-12-26') - start_date) / 365.0 AS DECIMAL(5, 1)))) AS years
    FROM erp_department_history h JOIN erp_employee e USING (employee_id) JOIN erp_department d USING (department_id)
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (years), list_avg(years) AS mean_years,
       years[(len(years) + 1) // 2] AS median_years, years[(len(years) * 9 + 9) // 10] AS p90_years
FROM departments
