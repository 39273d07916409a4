-- Employee rows and edits with a gender outside the allowed codes.
SELECT DISTINCT employee_id, update_id, gender
FROM (SELECT * FROM erp_employee UNION ALL BY NAME SELECT * FROM erp_employee_update)
WHERE lower(rtrim(gender, ' ')) NOT IN ('m', 'f', 'u')
