-- All products by revenue, with their running total and class.
WITH totals AS (
    SELECT product_id, CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS revenue
    FROM erp_product LEFT JOIN erp_order_detail USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS sales_rank, sum(revenue) OVER ranking AS running_revenue,
           sum(greatest(revenue, 0)) OVER () AS earned
    FROM totals
    WINDOW ranking AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (earned),
       CASE WHEN revenue <= 0 THEN 'none'
            WHEN (running_revenue - revenue) * 5 < earned * 4 THEN 'A'
            WHEN (running_revenue - revenue) * 20 < earned * 19 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
