-- Sales keys whose sum of rounded lines differs from their rounded sum.
SELECT *, CAST(staged_total - direct_total AS DECIMAL(19, 4)) AS difference
FROM (
    SELECT territory_id, product_id, customer_id, order_date, count(line_total) AS line_count,
           CAST(sum(round(line_total, 4)) AS DECIMAL(19, 4)) AS staged_total,
           CAST(round(sum(line_total), 4) AS DECIMAL(19, 4)) AS direct_total
    FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id)
    GROUP BY ALL
)
WHERE staged_total <> direct_total
