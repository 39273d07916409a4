-- The rows of each load's target before and after it, over two passes of the schedule.
WITH departments AS (
    SELECT department_id FROM erp_department
    WHERE coalesce(length(rtrim(name, ' ')), 0) <= 50 AND coalesce(length(rtrim(group_name, ' ')), 0) <= 50
), employees AS (
    SELECT employee_id, bool_or(update_id IS NULL) AS is_first
    FROM (FROM erp_employee UNION ALL BY NAME FROM erp_employee_update)
    WHERE coalesce(length(rtrim(job_title, ' ')), 0) <= 50
      AND coalesce(lower(rtrim(gender, ' ')), 'u') IN ('m', 'f', 'u')
    GROUP BY employee_id
), assignments AS (
    SELECT is_first, end_date
    FROM erp_department_history
    JOIN departments USING (department_id) JOIN employees USING (employee_id) JOIN erp_employee USING (employee_id)
    WHERE start_date IS NOT NULL
), counts AS (
    SELECT (SELECT count(*) FROM departments) AS departments,
           (SELECT count(*) FROM employees WHERE is_first) AS first_employees,
           (SELECT count(*) FROM employees) AS employees,
           (SELECT count(*) FROM assignments WHERE is_first) AS first_assignments,
           (SELECT count(*) + count(*) FILTER (is_first AND end_date IS NULL) FROM assignments) AS assignments,
           (SELECT count(*) FROM (SELECT customer_id FROM erp_customer JOIN erp_person USING (person_id)
                                  UNION SELECT customer_id FROM erp_order_header)) AS customers,
           (SELECT count(DISTINCT (date_trunc('month', order_date), product_id))
            FROM erp_order_detail JOIN erp_order_header USING (sales_order_id)) AS totals
)
SELECT calls.*
FROM counts, LATERAL (VALUES
    (1, 'departments', 0, departments),
    (1, 'employees', 0, first_employees),
    (1, 'assignments', 0, first_assignments),
    (1, 'employee_updates', first_employees, employees),
    (1, 'customer_placeholders', 0, customers),
    (1, 'month_summary', 0, totals),
    (2, 'departments', departments, departments),
    (2, 'employees', employees, employees),
    (2, 'assignments', first_assignments, assignments),
    (2, 'employee_updates', employees, employees),
    (2, 'customer_placeholders', customers, customers),
    (2, 'month_summary', totals, totals)
) AS calls (load_pass, load_name, rows_before, rows_after)
