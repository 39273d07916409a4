-- Each employee's latest valid row among the first extract and all edits.
SELECT employee_id, job_title, birth_date, gender, modified_date, update_id
FROM (SELECT * FROM erp_employee UNION ALL BY NAME SELECT * FROM erp_employee_update)
WHERE coalesce(length(rtrim(job_title, ' ')), 0) <= 50
  AND coalesce(lower(rtrim(gender, ' ')) IN ('m', 'f', 'u'), true)
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY modified_date DESC, update_id DESC NULLS LAST) = 1
