-- Products whose number is null, taken by the first batch, or shared within their own.
WITH additions AS (
    SELECT product_id, 2 AS batch, product_number
    FROM erp_product_update ANTI JOIN erp_product USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_date DESC, update_id DESC) = 1
), products AS (
    SELECT *, lower(rtrim(product_number, ' ')) AS number_key
    FROM (SELECT product_id, 1 AS batch, product_number FROM erp_product UNION ALL SELECT * FROM additions)
)
SELECT product_id, batch, product_number,
       CASE WHEN product_number IS NULL THEN 'null_key'
            WHEN batch > min(batch) OVER (PARTITION BY number_key) THEN 'already_stored'
            WHEN count(*) OVER (PARTITION BY number_key, batch) > 1 THEN 'repeated' END AS problem
FROM products
QUALIFY problem IS NOT NULL
