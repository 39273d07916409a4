-- The customers whose person fits, with the first run that saw both.
SELECT customer_id, title, first_name, middle_name, last_name,
       if(greatest(c.modified_date, p.modified_date) < TIMESTAMP '2014-01-01', 1, 2) AS load_run
FROM erp_customer c JOIN erp_person p USING (person_id)
WHERE coalesce(length(rtrim(title, ' ')), 0) <= 10
  AND coalesce(length(rtrim(first_name, ' ')), 0) <= 50
  AND coalesce(length(rtrim(middle_name, ' ')), 0) <= 50
  AND coalesce(length(rtrim(last_name, ' ')), 0) <= 50
