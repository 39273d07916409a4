-- Totals per month and product, and the last run in which the month gained a line.
WITH totals AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, product_id, count(*) AS line_count,
           CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS quantity,
           CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS revenue,
           max(greatest(l.modified_date, h.modified_date)) AS last_arrival
    FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (last_arrival),
       if(max(last_arrival) OVER (PARTITION BY order_month) < TIMESTAMP '2014-01-01', 1, 2) AS written_run
FROM totals
