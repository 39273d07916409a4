-- Monthly revenue per territory, year to date and against a year earlier.
WITH months AS (
    SELECT territory_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS revenue
    FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id)
    GROUP BY ALL
)
SELECT m.*,
       sum(m.revenue) OVER (PARTITION BY m.territory_id, year(m.order_month) ORDER BY m.order_month) AS year_to_date,
       p.revenue AS prior_year_revenue, CAST(m.revenue AS DOUBLE) / nullif(p.revenue, 0) AS prior_year_ratio
FROM months m
LEFT JOIN months p
       ON p.territory_id IS NOT DISTINCT FROM m.territory_id AND p.order_month = m.order_month - INTERVAL 1 YEAR
