-- Each product number's first valid row: by run, then by product id.
WITH offered AS (
    SELECT *, 1 AS load_run FROM erp_product
    UNION ALL BY NAME
    SELECT *, 2 AS load_run FROM erp_product_update
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_date DESC, update_id DESC) = 1
)
SELECT product_number, name, make_flag, load_run
FROM offered
WHERE length(rtrim(product_number, ' ')) <= 25
  AND coalesce(length(rtrim(name, ' ')), 0) <= 50
QUALIFY row_number() OVER (PARTITION BY lower(rtrim(product_number, ' ')) ORDER BY load_run, product_id) = 1
