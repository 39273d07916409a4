-- Days from the order date until a line and its header were both saved, per order month.
WITH arrivals AS (
    SELECT order_date, CAST(greatest(l.modified_date, h.modified_date) AS DATE) AS arrival, line_total
    FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id)
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS line_count,
       coalesce(sum(line_total) FILTER (arrival > last_day(order_date)), 0) AS amount_after_close,
       CAST(quantile_disc(arrival - order_date, 0.5) AS INTEGER) AS median_days,
       CAST(quantile_disc(arrival - order_date, 0.99) AS INTEGER) AS p99_days,
       CAST(max(arrival - order_date) AS INTEGER) AS max_days
FROM arrivals
GROUP BY order_month
