-- Source texts that are longer than their limit.
WITH texts (table_name, column_name, row_id, content, max_length) AS (
    SELECT 'erp_employee', 'national_id_number', employee_id, national_id_number, 15 FROM erp_employee
    UNION ALL SELECT 'erp_employee', 'login_id', employee_id, login_id, 256 FROM erp_employee
    UNION ALL SELECT 'erp_employee', 'job_title', employee_id, job_title, 50 FROM erp_employee
    UNION ALL SELECT 'erp_employee', 'gender', employee_id, gender, 1 FROM erp_employee
    UNION ALL SELECT 'erp_department', 'name', department_id, name, 50 FROM erp_department
    UNION ALL SELECT 'erp_department', 'group_name', department_id, group_name, 50 FROM erp_department
    UNION ALL SELECT 'erp_product', 'product_number', product_id, product_number, 25 FROM erp_product
    UNION ALL SELECT 'erp_product', 'name', product_id, name, 50 FROM erp_product
    UNION ALL SELECT 'erp_person', 'title', person_id, title, 10 FROM erp_person
    UNION ALL SELECT 'erp_person', 'first_name', person_id, first_name, 50 FROM erp_person
    UNION ALL SELECT 'erp_person', 'middle_name', person_id, middle_name, 50 FROM erp_person
    UNION ALL SELECT 'erp_person', 'last_name', person_id, last_name, 50 FROM erp_person
    UNION ALL SELECT 'erp_territory', 'country_region_code', territory_id, country_region_code, 10 FROM erp_territory
    UNION ALL SELECT 'erp_territory', 'name', territory_id, name, 50 FROM erp_territory
    UNION ALL SELECT 'erp_territory', 'territory_group', territory_id, territory_group, 50 FROM erp_territory
)
SELECT table_name, column_name, row_id, CAST(length(rtrim(content, ' ')) AS INTEGER) AS text_length, max_length
FROM texts
WHERE text_length > max_length
