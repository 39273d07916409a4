-- Each customer's recency, frequency and revenue, scored by the share of customers who do worse.
WITH customers AS (
    SELECT customer_id,
           CAST((SELECT max(order_date) FROM erp_order_header) - max(order_date) AS INTEGER) AS recency_days,
           count(DISTINCT sales_order_id) AS order_count,
           CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS revenue
    FROM erp_order_header h LEFT JOIN erp_order_detail l USING (sales_order_id)
    GROUP BY customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM customers
