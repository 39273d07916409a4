-- Each load's outcome when one bad row refuses it. A table is stored only if no offered row is bad.
WITH stg_employee AS (
    SELECT employee_id, gender,
           NOT (coalesce(length(rtrim(national_id_number, ' ')), 0) <= 15
                AND coalesce(length(rtrim(login_id, ' ')), 0) <= 256
                AND coalesce(length(rtrim(job_title, ' ')), 0) <= 50
                AND coalesce(length(rtrim(gender, ' ')), 0) <= 1) AS bad
    FROM erp_employee
), stg_department AS (
    SELECT department_id,
           NOT (coalesce(length(rtrim(name, ' ')), 0) <= 50
                AND coalesce(length(rtrim(group_name, ' ')), 0) <= 50) AS bad
    FROM erp_department
), stg_product AS (
    SELECT lower(rtrim(product_number, ' ')) AS number_key,
           product_number IS NULL OR count(*) OVER (PARTITION BY number_key) > 1 OR
           NOT (coalesce(length(rtrim(product_number, ' ')), 0) <= 25
                AND coalesce(length(rtrim(name, ' ')), 0) <= 50) AS bad
    FROM erp_product
), stg_customer AS (
    SELECT customer_id,
           NOT (coalesce(length(rtrim(title, ' ')), 0) <= 10
                AND coalesce(length(rtrim(first_name, ' ')), 0) <= 50
                AND coalesce(length(rtrim(middle_name, ' ')), 0) <= 50
                AND coalesce(length(rtrim(last_name, ' ')), 0) <= 50) AS bad
    FROM erp_customer JOIN erp_person USING (person_id)
), stg_territory AS (
    SELECT territory_id,
           NOT (coalesce(length(rtrim(name, ' ')), 0) <= 50
                AND coalesce(length(rtrim(country_region_code, ' ')), 0) <= 10
                AND coalesce(length(rtrim(territory_group, ' ')), 0) <= 50) AS bad
    FROM erp_territory
), triples AS (
    SELECT DISTINCT order_date, due_date, ship_date FROM erp_order_header
), stg_sales AS (
    SELECT territory_id, lower(rtrim(product_number, ' ')) AS number_key, customer_id, order_date,
           NOT (coalesce(length(rtrim(product_number, ' ')), 0) <= 25) AS bad
    FROM erp_order_detail
    JOIN erp_order_header USING (sales_order_id)
    JOIN erp_product USING (product_id)
    JOIN erp_customer USING (customer_id)
), dim_employee AS (
    SELECT employee_id, NOT coalesce(lower(rtrim(gender, ' ')) IN ('m', 'f', 'u'), true) AS bad_gender
    FROM stg_employee QUALIFY NOT bool_or(bad) OVER ()
), dim_department AS (
    SELECT * FROM stg_department QUALIFY NOT bool_or(bad) OVER ()
), dim_product AS (
    SELECT * FROM stg_product QUALIFY NOT bool_or(bad) OVER ()
), dim_customer AS (
    SELECT * FROM stg_customer QUALIFY NOT bool_or(bad) OVER ()
), dim_territory AS (
    SELECT * FROM stg_territory QUALIFY NOT bool_or(bad) OVER ()
), fact_employee_department AS (
    SELECT start_date IS NULL OR (SELECT bool_or(bad_gender) FROM dim_employee) AS bad
    FROM erp_department_history JOIN dim_employee USING (employee_id) JOIN dim_department USING (department_id)
), fact_sales AS (
    SELECT DISTINCT territory_id, number_key, customer_id, order_date, due_date, ship_date,
           NOT coalesce(territory_id IN (SELECT territory_id FROM dim_territory)
                        AND number_key IN (SELECT number_key FROM dim_product)
                        AND customer_id IN (SELECT customer_id FROM dim_customer), false) AS bad
    FROM (SELECT * FROM stg_sales QUALIFY NOT bool_or(bad) OVER ()) JOIN triples USING (order_date)
), loads (table_name, offered_rows, bad_rows) AS (
    SELECT 'stg_department_history', count(*), 0 FROM erp_department_history
    UNION ALL SELECT 'stg_date', count(*), 0 FROM triples
    UNION ALL SELECT 'dim_date', count(*), 0 FROM triples
    UNION ALL SELECT 'dim_employee', count(*), count(*) FILTER (bad_gender) FROM dim_employee
    UNION ALL SELECT 'stg_employee', count(*), count(*) FILTER (bad) FROM stg_employee
    UNION ALL SELECT 'stg_department', count(*), count(*) FILTER (bad) FROM stg_department
    UNION ALL SELECT 'stg_product', count(*), count(*) FILTER (bad) FROM stg_product
    UNION ALL SELECT 'stg_customer', count(*), count(*) FILTER (bad) FROM stg_customer
    UNION ALL SELECT 'stg_territory', count(*), count(*) FILTER (bad) FROM stg_territory
    UNION ALL SELECT 'stg_sales', count(*), count(*) FILTER (bad) FROM stg_sales
    UNION ALL SELECT 'dim_department', count(*), count(*) FILTER (bad) FROM dim_department
    UNION ALL SELECT 'dim_product', count(*), count(*) FILTER (bad) FROM dim_product
    UNION ALL SELECT 'dim_customer', count(*), count(*) FILTER (bad) FROM dim_customer
    UNION ALL SELECT 'dim_territory', count(*), count(*) FILTER (bad) FROM dim_territory
    UNION ALL SELECT 'fact_employee_department', count(*), count(*) FILTER (bad) FROM fact_employee_department
    UNION ALL SELECT 'fact_sales', count(*), count(*) FILTER (bad) FROM fact_sales
)
SELECT *, if(bad_rows = 0, offered_rows, 0) AS stored_rows FROM loads
