-- Distinct employees per department on the first of each month.
WITH snapshots AS (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)), DATE '2014-12-01', INTERVAL 1 MONTH))::DATE
               AS snapshot_date
    FROM erp_department_history
), counts AS (
    SELECT department_id, snapshot_date, count(DISTINCT employee_id) AS headcount
    FROM erp_department_history h JOIN erp_employee e USING (employee_id) JOIN erp_department d USING (department_id)
    JOIN snapshots ON snapshot_date BETWEEN start_date AND coalesce(end_date, DATE '2014-12-26')
    GROUP BY ALL
)
SELECT c.*, c.headcount - coalesce(p.headcount, 0) AS headcount_change
FROM counts c
LEFT JOIN counts p ON p.department_id = c.department_id AND p.snapshot_date = c.snapshot_date - INTERVAL 1 MONTH
