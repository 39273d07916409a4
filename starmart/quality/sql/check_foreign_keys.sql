-- Non-null ids that find no row in the table they refer to.
WITH named_customers AS (
    SELECT customer_id FROM erp_customer SEMI JOIN erp_person USING (person_id)
), orphans (table_name, column_name, missing_id) AS (
    SELECT 'erp_department_history', 'employee_id', employee_id
    FROM erp_department_history ANTI JOIN erp_employee USING (employee_id)
    UNION ALL
    SELECT 'erp_department_history', 'department_id', department_id
    FROM erp_department_history ANTI JOIN erp_department USING (department_id)
    UNION ALL
    SELECT 'erp_order_detail', 'sales_order_id', sales_order_id
    FROM erp_order_detail ANTI JOIN erp_order_header USING (sales_order_id)
    UNION ALL
    SELECT 'erp_order_detail', 'product_id', product_id
    FROM erp_order_detail ANTI JOIN erp_product USING (product_id)
    UNION ALL
    SELECT 'erp_order_header', 'territory_id', territory_id
    FROM erp_order_header ANTI JOIN erp_territory USING (territory_id)
    UNION ALL
    SELECT 'erp_order_header', 'customer_id', customer_id
    FROM erp_order_header ANTI JOIN named_customers USING (customer_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
