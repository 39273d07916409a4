-- Each order date's true sales beside what a lookup by order date alone would store.
WITH days AS (
    SELECT order_date, count(DISTINCT (order_date, due_date, ship_date)) AS triple_count,
           count(product_id) AS line_count, CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS true_amount
    FROM erp_order_header h LEFT JOIN erp_order_detail l USING (sales_order_id)
    GROUP BY ALL
)
SELECT *, true_amount * triple_count AS loaded_amount, true_amount * (triple_count - 1) AS excess_amount FROM days
