-- Product attributes whose latest update differs from the first extract.
WITH latest AS (
    SELECT * FROM erp_product_update
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_date DESC, update_id DESC) = 1
), compared AS (
    SELECT product_id, unnest(['product_number', 'name', 'make_flag']) AS column_name,
           unnest([p.product_number, p.name, CAST(p.make_flag AS VARCHAR)]) AS stored_value,
           unnest([u.product_number, u.name, CAST(u.make_flag AS VARCHAR)]) AS current_value
    FROM erp_product p JOIN latest u USING (product_id)
)
SELECT * FROM compared
WHERE lower(rtrim(stored_value, ' ')) IS DISTINCT FROM lower(rtrim(current_value, ' '))
