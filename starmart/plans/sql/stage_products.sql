-- The lowest fitting product of each number.
SELECT product_number, name, make_flag
FROM erp_product
WHERE length(rtrim(product_number, ' ')) <= 25
  AND coalesce(length(rtrim(name, ' ')), 0) <= 50
QUALIFY row_number() OVER (PARTITION BY lower(rtrim(product_number, ' ')) ORDER BY product_id) = 1
