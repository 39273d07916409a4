-- Daily quantity per product, and its sum over the trailing 28 days.
WITH days AS (
    SELECT product_id, order_date, CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS quantity
    FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id)
    GROUP BY ALL
)
SELECT *, CAST(sum(quantity) OVER recent AS BIGINT) AS quantity_28d,
       CAST(count(*) OVER recent AS INTEGER) AS selling_days_28d,
       CAST(order_date - lag(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS INTEGER)
           AS days_since_previous
FROM days
WINDOW recent AS (PARTITION BY product_id ORDER BY order_date RANGE INTERVAL 27 DAYS PRECEDING)
