-- The rows of a first direct build, and those among them that a second one stores again.
WITH employees AS (
    SELECT employee_id FROM erp_employee
    WHERE coalesce(length(rtrim(job_title, ' ')), 0) <= 50
      AND coalesce(lower(rtrim(gender, ' ')) IN ('m', 'f', 'u'), true)
), departments AS (
    SELECT department_id FROM erp_department
    WHERE greatest(length(rtrim(name, ' ')), length(rtrim(group_name, ' ')), 0) <= 50
), numbers AS (
    SELECT DISTINCT lower(rtrim(product_number, ' ')) AS number_key FROM erp_product
    WHERE length(rtrim(product_number, ' ')) <= 25 AND coalesce(length(rtrim(name, ' ')), 0) <= 50
), customers AS (
    SELECT customer_id FROM erp_customer JOIN erp_person USING (person_id)
    WHERE coalesce(length(rtrim(title, ' ')), 0) <= 10
      AND coalesce(length(rtrim(first_name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(middle_name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(last_name, ' ')), 0) <= 50
), territories AS (
    SELECT territory_id FROM erp_territory
    WHERE coalesce(length(rtrim(country_region_code, ' ')), 0) <= 10
      AND greatest(length(rtrim(name, ' ')), length(rtrim(territory_group, ' ')), 0) <= 50
), triples AS (
    SELECT DISTINCT order_date, due_date, ship_date, due_date IS NULL OR ship_date IS NULL AS stored_again
    FROM erp_order_header
), assignments AS (
    SELECT end_date IS NULL AS stored_again
    FROM erp_department_history JOIN employees USING (employee_id) JOIN departments USING (department_id)
    WHERE start_date IS NOT NULL
), sales AS (
    SELECT DISTINCT h.territory_id, number_key, h.customer_id, triples.*
    FROM erp_order_detail
    JOIN erp_order_header h USING (sales_order_id)
    JOIN erp_product USING (product_id)
    JOIN numbers ON number_key = lower(rtrim(product_number, ' '))
    JOIN customers USING (customer_id)
    JOIN territories USING (territory_id)
    JOIN triples ON triples.order_date = h.order_date
)
SELECT 'dim_date' AS table_name, count(*) AS first_run_rows, count(*) FILTER (stored_again) AS second_run_rows
FROM triples
UNION ALL SELECT 'fact_employee_department', count(*), count(*) FILTER (stored_again) FROM assignments
UNION ALL SELECT 'fact_sales', count(*), count(*) FILTER (stored_again) FROM sales
UNION ALL SELECT 'dim_employee', count(*), 0 FROM employees
UNION ALL SELECT 'dim_department', count(*), 0 FROM departments
UNION ALL SELECT 'dim_product', count(*), 0 FROM numbers
UNION ALL SELECT 'dim_customer', count(*), 0 FROM customers
UNION ALL SELECT 'dim_territory', count(*), 0 FROM territories
