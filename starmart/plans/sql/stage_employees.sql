-- The employees whose text fits the staging table.
SELECT * FROM erp_employee
WHERE coalesce(length(rtrim(national_id_number, ' ')), 0) <= 15
  AND coalesce(length(rtrim(login_id, ' ')), 0) <= 256
  AND coalesce(length(rtrim(job_title, ' ')), 0) <= 50
  AND coalesce(length(rtrim(gender, ' ')), 0) <= 1
