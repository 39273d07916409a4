-- Dates that come before one they should follow, per record.
WITH gaps (table_name, column_name, should_follow, row_id, days_early) AS (
    SELECT 'erp_employee', 'hire_date', 'birth_date', employee_id, birth_date - hire_date FROM erp_employee
    UNION ALL
    SELECT 'erp_department_history', 'start_date', 'hire_date', employee_id, hire_date - start_date
    FROM erp_department_history JOIN erp_employee USING (employee_id)
    UNION ALL
    SELECT 'erp_department_history', 'end_date', 'start_date', employee_id, start_date - end_date
    FROM erp_department_history
    UNION ALL
    SELECT 'erp_order_header', 'due_date', 'order_date', sales_order_id, order_date - due_date FROM erp_order_header
    UNION ALL
    SELECT 'erp_order_header', 'ship_date', 'order_date', sales_order_id, order_date - ship_date FROM erp_order_header
)
SELECT table_name, column_name, should_follow, row_id, count(*) AS row_count,
       CAST(max(days_early) AS INTEGER) AS max_days_early
FROM gaps
WHERE days_early > 0
GROUP BY ALL
