-- Tenure and age under the staged and the direct reading, compared per department.
WITH history AS (
    SELECT department_id, start_date, end_date, birth_date, h.modified_date AS saved,
           (SELECT CAST(max(modified_date) AS DATE) FROM erp_employee) AS latest
    FROM erp_department_history h JOIN erp_employee e USING (employee_id) JOIN erp_department d USING (department_id)
    WHERE start_date IS NOT NULL
), readings AS (
    SELECT *, CAST((coalesce(end_date, DATE '2014-12-26') - start_date) / 365.0 AS DECIMAL(5, 1)) AS staged,
           CAST((coalesce(end_date, latest) - start_date) / 365.0 AS DECIMAL(5, 1)) AS direct
    FROM history
)
SELECT department_id, count(*) AS assignment_count, count(*) FILTER (staged <> direct) AS tenure_differs,
       count(birth_date) FILTER (year(saved) <> year(latest)) AS age_differs,
       CAST(sum(staged) AS DECIMAL(20, 1)) AS staged_years, CAST(sum(direct) AS DECIMAL(20, 1)) AS direct_years
FROM readings
GROUP BY ALL
