-- Every named or ordering customer, and whether they ordered before their person was known.
WITH named AS (
    SELECT customer_id, first_name, last_name, greatest(c.modified_date, p.modified_date) AS named_at
    FROM erp_customer c JOIN erp_person p USING (person_id)
), ordering AS (
    SELECT customer_id, min(modified_date) AS ordered_at FROM erp_order_header GROUP BY ALL
)
SELECT customer_id, first_name, last_name,
       CASE WHEN named_at IS NULL THEN 'placeholder'
            WHEN ordered_at < TIMESTAMP '2014-01-01' AND named_at >= TIMESTAMP '2014-01-01' THEN 'filled'
            ELSE 'complete' END AS status
FROM named FULL JOIN ordering USING (customer_id)
