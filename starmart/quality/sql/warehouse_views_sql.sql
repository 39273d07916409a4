-- The values of every text column of both views, grouped without regard to case and trailing spaces.
WITH products AS (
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
), sales AS (
    SELECT DISTINCT t.*, n.product_number, n.product_name, c.*, d.*
    FROM erp_order_detail l
    JOIN erp_order_header h ON h.sales_order_id = l.sales_order_id
    JOIN erp_product p ON p.product_id = l.product_id
    JOIN products n ON n.number_key = lower(rtrim(p.product_number, ' '))
    JOIN customers c ON c.customer_id = h.customer_id
    JOIN territories t ON t.territory_id = h.territory_id
    JOIN (SELECT DISTINCT order_date, due_date, ship_date FROM erp_order_header) d ON d.order_date = h.order_date
), hr AS (
    SELECT name AS department_name, group_name, job_title, gender
    FROM erp_department_history JOIN erp_employee USING (employee_id) JOIN erp_department USING (department_id)
    WHERE start_date IS NOT NULL
      AND coalesce(length(rtrim(name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(group_name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(national_id_number, ' ')), 0) <= 15
      AND coalesce(length(rtrim(login_id, ' ')), 0) <= 256
      AND coalesce(length(rtrim(job_title, ' ')), 0) <= 50
      AND coalesce(lower(rtrim(gender, ' ')), 'u') IN ('m', 'f', 'u')
), texts AS (
    SELECT 'hr' AS view_name, column_name, spelling
    FROM hr UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (department_name, group_name, job_title, gender))
    UNION ALL
    SELECT 'sales', column_name, spelling
    FROM sales UNPIVOT INCLUDE NULLS (spelling FOR column_name IN (
        territory_name, country, territory_group, product_number, product_name, first_name, last_name))
)
SELECT view_name, column_name, lower(rtrim(spelling, ' ')) AS text_key,
       count(*) AS row_count, count(DISTINCT spelling) AS spelling_count
FROM texts
GROUP BY ALL
