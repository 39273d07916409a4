-- The customers whose person fits the staging table.
SELECT customer_id, title, first_name, middle_name, last_name
FROM erp_customer JOIN erp_person USING (person_id)
WHERE coalesce(length(rtrim(title, ' ')), 0) <= 10
  AND coalesce(length(rtrim(first_name, ' ')), 0) <= 50
  AND coalesce(length(rtrim(middle_name, ' ')), 0) <= 50
  AND coalesce(length(rtrim(last_name, ' ')), 0) <= 50
