-- Comparable full names that at least two customers share.
SELECT lower(rtrim(first_name, ' ')) AS first_key, lower(rtrim(middle_name, ' ')) AS middle_key,
       lower(rtrim(last_name, ' ')) AS last_key,
       count(*) AS customer_count, count(DISTINCT person_id) AS person_count,
       count(DISTINCT (first_name, middle_name, last_name, true)) AS spelling_count,
       min(customer_id) AS first_customer_id
FROM erp_customer JOIN erp_person USING (person_id)
GROUP BY ALL
HAVING count(*) > 1
