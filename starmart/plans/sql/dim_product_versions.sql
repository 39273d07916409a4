-- The rows at which a product's number, name or flag changed, with their periods of validity.
WITH states AS (
    SELECT *, (lower(rtrim(product_number, ' ')), lower(rtrim(name, ' ')), make_flag) AS content
    FROM (SELECT * FROM erp_product UNION ALL BY NAME SELECT * FROM erp_product_update)
    QUALIFY row_number() OVER (PARTITION BY product_id, modified_date ORDER BY update_id DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY modified_date)
)
SELECT product_id, CAST(row_number() OVER history AS INTEGER) AS version, product_number, name, make_flag,
       modified_date AS valid_from, lead(modified_date) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY modified_date)
