-- Active customers and revenue by month of first order and months since.
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
        FROM erp_order_header
        GROUP BY customer_id
    )
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS revenue
FROM erp_order_header h LEFT JOIN erp_order_detail l USING (sales_order_id) JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
