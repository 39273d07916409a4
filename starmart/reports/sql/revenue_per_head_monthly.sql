-- Monthly revenue and the number of employees on the month's first day.
WITH months AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS revenue
    FROM erp_order_header h LEFT JOIN erp_order_detail l USING (sales_order_id)
    GROUP BY ALL
), posts AS (
    SELECT employee_id, start_date, coalesce(end_date, DATE '2014-12-26') AS last_day
    FROM erp_department_history h JOIN erp_employee e USING (employee_id) JOIN erp_department d USING (department_id)
)
SELECT order_month, revenue, count(DISTINCT employee_id) AS headcount,
       CAST(revenue AS DOUBLE) / nullif(count(DISTINCT employee_id), 0) AS revenue_per_head
FROM months LEFT JOIN posts ON order_month BETWEEN start_date AND last_day
GROUP BY order_month, revenue
