-- Attributes in which an employee's latest edit differs from their first row.
WITH latest AS (
    SELECT * FROM erp_employee_update
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY modified_date DESC, update_id DESC) = 1
), compared AS (
    SELECT employee_id, unnest(['job_title', 'birth_date', 'gender']) AS column_name,
           unnest([e.job_title, CAST(e.birth_date AS VARCHAR), e.gender]) AS stored_value,
           unnest([u.job_title, CAST(u.birth_date AS VARCHAR), u.gender]) AS current_value
    FROM erp_employee e JOIN latest u USING (employee_id)
)
SELECT * FROM compared WHERE lower(rtrim(stored_value, ' ')) IS DISTINCT FROM lower(rtrim(current_value, ' '))
