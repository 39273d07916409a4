-- The departments that fit, with the first run that saw each.
SELECT department_id, name, group_name, if(modified_date < TIMESTAMP '2014-01-01', 1, 2) AS load_run
FROM erp_department
WHERE coalesce(length(rtrim(name, ' ')), 0) <= 50
  AND coalesce(length(rtrim(group_name, ' ')), 0) <= 50
