-- The number of rows in each of the sixteen tables when bad rows are set aside.
WITH staged_employees AS (
    SELECT employee_id, coalesce(lower(rtrim(gender, ' ')) IN ('m', 'f', 'u'), true) AS valid_gender
    FROM erp_employee
    WHERE coalesce(length(rtrim(national_id_number, ' ')), 0) <= 15
      AND coalesce(length(rtrim(login_id, ' ')), 0) <= 256
      AND coalesce(length(rtrim(job_title, ' ')), 0) <= 50
      AND coalesce(length(rtrim(gender, ' ')), 0) <= 1
), departments AS (
    SELECT department_id
    FROM erp_department
    WHERE coalesce(length(rtrim(name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(group_name, ' ')), 0) <= 50
), products AS (
    SELECT lower(rtrim(product_number, ' ')) AS number_key, product_number, name AS product_name
    FROM erp_product
    WHERE length(rtrim(product_number, ' ')) <= 25
      AND coalesce(length(rtrim(name, ' ')), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY number_key ORDER BY product_id) = 1
), customers AS (
    SELECT customer_id, first_name, last_name
    FROM erp_customer JOIN erp_person USING (person_id)
    WHERE coalesce(length(rtrim(title, ' ')), 0) <= 10
      AND coalesce(length(rtrim(first_name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(middle_name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(last_name, ' ')), 0) <= 50
), territories AS (
    SELECT territory_id, name AS territory_name, country_region_code AS country, territory_group
    FROM erp_territory
    WHERE coalesce(length(rtrim(name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(country_region_code, ' ')), 0) <= 10
      AND coalesce(length(rtrim(territory_group, ' ')), 0) <= 50
), triples AS (
    SELECT DISTINCT order_date, due_date, ship_date FROM erp_order_header
), offered_lines AS (
    SELECT territory_id, lower(rtrim(product_number, ' ')) AS number_key, customer_id, order_date,
           coalesce(length(rtrim(product_number, ' ')), 0) <= 25 AS fits
    FROM erp_order_detail
    JOIN erp_order_header USING (sales_order_id)
    JOIN erp_product USING (product_id)
    JOIN erp_customer USING (customer_id)
), sales AS (
    SELECT DISTINCT territory_id, number_key, customer_id, order_date, due_date, ship_date
    FROM offered_lines
    JOIN territories USING (territory_id)
    JOIN products USING (number_key)
    JOIN customers USING (customer_id)
    JOIN triples USING (order_date)
)
SELECT 'stg_employee' AS table_name, count(*) AS row_count FROM staged_employees
UNION ALL SELECT 'stg_department_history', count(*) FROM erp_department_history
UNION ALL SELECT 'stg_sales', count(*) FROM offered_lines WHERE fits
UNION ALL SELECT 'dim_employee', count(*) FROM staged_employees WHERE valid_gender
UNION ALL SELECT unnest(['stg_department', 'dim_department']), (SELECT count(*) FROM departments)
UNION ALL SELECT unnest(['stg_product', 'dim_product']), (SELECT count(*) FROM products)
UNION ALL SELECT unnest(['stg_customer', 'dim_customer']), (SELECT count(*) FROM customers)
UNION ALL SELECT unnest(['stg_territory', 'dim_territory']), (SELECT count(*) FROM territories)
UNION ALL SELECT unnest(['stg_date', 'dim_date']), (SELECT count(*) FROM triples)
UNION ALL SELECT 'fact_sales', count(*) FROM sales
UNION ALL
SELECT 'fact_employee_department', count(*)
FROM erp_department_history JOIN staged_employees USING (employee_id) JOIN departments USING (department_id)
WHERE valid_gender AND start_date IS NOT NULL
