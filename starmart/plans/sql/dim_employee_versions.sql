-- One row for each change to an employee's job title, birth date or gender.
WITH states AS (
    SELECT *, (lower(rtrim(job_title, ' ')), birth_date, lower(rtrim(gender, ' '))) AS content
    FROM (SELECT NULL AS update_id, * FROM erp_employee UNION ALL SELECT * FROM erp_employee_update)
    QUALIFY row_number() OVER (PARTITION BY employee_id, modified_date ORDER BY update_id DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY employee_id ORDER BY modified_date)
)
SELECT employee_id, CAST(row_number() OVER in_order AS INTEGER) AS version, job_title, birth_date, gender,
       modified_date AS valid_from, lead(modified_date) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY employee_id ORDER BY modified_date)
