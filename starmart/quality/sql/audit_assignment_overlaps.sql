-- Pairs of one employee's distinct assignments that share a day.
WITH periods AS (
    SELECT DISTINCT employee_id, department_id, start_date, coalesce(end_date, DATE '2014-12-26') AS last_day
    FROM erp_department_history
    WHERE department_id IS NOT NULL AND start_date <= last_day
)
SELECT a.employee_id,
       a.department_id AS first_department_id, a.start_date AS first_start, a.last_day AS first_end,
       b.department_id AS second_department_id, b.start_date AS second_start, b.last_day AS second_end,
       CAST(least(a.last_day, b.last_day) - greatest(a.start_date, b.start_date) + 1 AS INTEGER) AS overlap_days
FROM periods a JOIN periods b ON a.employee_id = b.employee_id
WHERE (a.start_date, a.last_day, a.department_id) < (b.start_date, b.last_day, b.department_id)
  AND overlap_days > 0
