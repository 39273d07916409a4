-- Prices and rebates per product and year.
SELECT product_id, CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(order_qty) AS BIGINT) AS quantity,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       CAST(CAST(sum(unit_price) * 10000 AS HUGEINT) // count(*) * 0.0001 AS DECIMAL(19, 4)) AS mean_price,
       CAST(sum(order_qty * unit_price) AS DOUBLE) / sum(order_qty) AS weighted_price,
       CAST(sum(order_qty * unit_price - line_total) AS DECIMAL(38, 6)) AS rebate_amount
FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id)
WHERE order_qty > 0 AND unit_price IS NOT NULL AND line_total IS NOT NULL
GROUP BY ALL
