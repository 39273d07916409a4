-- Each employee's first valid row: from the first extract, or else their latest edit.
WITH offered AS (
    SELECT *, 1 AS load_run FROM erp_employee
    UNION ALL BY NAME
    SELECT *, 2 AS load_run FROM erp_employee_update
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY modified_date DESC, update_id DESC) = 1
)
SELECT employee_id, job_title, birth_date, gender, modified_date, load_run
FROM offered
WHERE coalesce(length(rtrim(job_title, ' ')), 0) <= 50
  AND coalesce(lower(rtrim(gender, ' ')) IN ('m', 'f', 'u'), true)
QUALIFY load_run = min(load_run) OVER (PARTITION BY employee_id)
