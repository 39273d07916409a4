-- Prices at least five times above or below the product's most frequent one.
WITH prices AS (
    SELECT product_id, unit_price, count(*) AS line_count, coalesce(sum(line_total), 0) AS amount
    FROM erp_order_detail
    WHERE unit_price > 0
    GROUP BY ALL
), usual AS (
    SELECT product_id, unit_price AS usual_price
    FROM prices
    WHERE line_count >= 3
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_count DESC, unit_price) = 1
)
SELECT * FROM prices JOIN usual USING (product_id)
WHERE unit_price >= 5 * usual_price OR 5 * unit_price <= usual_price
