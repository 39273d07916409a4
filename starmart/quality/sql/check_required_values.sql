-- Rows with a null in a required column.
WITH gaps (table_name, column_name, row_id) AS (
    SELECT 'erp_department_history', 'department_id', employee_id
    FROM erp_department_history WHERE department_id IS NULL
    UNION ALL
    SELECT 'erp_department_history', 'start_date', employee_id
    FROM erp_department_history WHERE start_date IS NULL
    UNION ALL
    SELECT 'erp_order_header', 'territory_id', sales_order_id
    FROM erp_order_header WHERE territory_id IS NULL
    UNION ALL
    SELECT 'erp_product', 'product_number', product_id
    FROM erp_product WHERE product_number IS NULL
)
SELECT *, count(*) AS row_count FROM gaps GROUP BY ALL
