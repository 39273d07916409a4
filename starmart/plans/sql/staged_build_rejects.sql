-- The rows that a staged build sets aside, counted per table and first broken rule.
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
    FROM offered_lines JOIN triples USING (order_date)
    WHERE fits
), screened_products AS (
    SELECT product_id, lower(rtrim(product_number, ' ')) AS number_key, CASE
        WHEN product_number IS NULL THEN 'missing:product_number'
        WHEN length(rtrim(product_number, ' ')) > 25 THEN 'too_long:product_number'
        WHEN length(rtrim(name, ' ')) > 50 THEN 'too_long:name'
    END AS reason FROM erp_product
), verdicts (table_name, reject_reason) AS (
    SELECT 'stg_employee', CASE
        WHEN length(rtrim(national_id_number, ' ')) > 15 THEN 'too_long:national_id_number'
        WHEN length(rtrim(login_id, ' ')) > 256 THEN 'too_long:login_id'
        WHEN length(rtrim(job_title, ' ')) > 50 THEN 'too_long:job_title'
        WHEN length(rtrim(gender, ' ')) > 1 THEN 'too_long:gender'
    END FROM erp_employee
    UNION ALL
    SELECT 'stg_department', CASE
        WHEN length(rtrim(name, ' ')) > 50 THEN 'too_long:name'
        WHEN length(rtrim(group_name, ' ')) > 50 THEN 'too_long:group_name'
    END FROM erp_department
    UNION ALL
    SELECT 'stg_customer', CASE
        WHEN length(rtrim(title, ' ')) > 10 THEN 'too_long:title'
        WHEN length(rtrim(first_name, ' ')) > 50 THEN 'too_long:first_name'
        WHEN length(rtrim(middle_name, ' ')) > 50 THEN 'too_long:middle_name'
        WHEN length(rtrim(last_name, ' ')) > 50 THEN 'too_long:last_name'
    END FROM erp_customer JOIN erp_person USING (person_id)
    UNION ALL
    SELECT 'stg_territory', CASE
        WHEN length(rtrim(name, ' ')) > 50 THEN 'too_long:name'
        WHEN length(rtrim(country_region_code, ' ')) > 10 THEN 'too_long:country'
        WHEN length(rtrim(territory_group, ' ')) > 50 THEN 'too_long:territory_group'
    END FROM erp_territory
    UNION ALL
    SELECT 'stg_product', CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN product_id > min(product_id) OVER (PARTITION BY number_key, reason) THEN 'repeated:product_number'
    END FROM screened_products
    UNION ALL
    SELECT 'stg_sales', 'too_long:product_number' FROM offered_lines WHERE NOT fits
    UNION ALL
    SELECT 'dim_employee', 'not_allowed:gender' FROM staged_employees WHERE NOT valid_gender
    UNION ALL
    SELECT 'fact_employee_department', CASE
        WHEN start_date IS NULL THEN 'missing:start_date'
        WHEN NOT valid_gender THEN 'unknown:employee_id'
    END FROM erp_department_history JOIN staged_employees USING (employee_id) JOIN departments USING (department_id)
    UNION ALL
    SELECT 'fact_sales', CASE
        WHEN territory_id IS NULL THEN 'missing:territory_id'
        WHEN number_key IS NULL THEN 'missing:product_number'
        WHEN territory_id NOT IN (SELECT territory_id FROM territories) THEN 'unknown:territory_id'
        WHEN number_key NOT IN (SELECT number_key FROM products) THEN 'unknown:product_number'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown:customer_id'
    END FROM sales
)
SELECT table_name, reject_reason, count(*) AS row_count FROM verdicts WHERE reject_reason IS NOT NULL GROUP BY ALL
