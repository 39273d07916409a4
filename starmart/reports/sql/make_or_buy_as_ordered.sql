-- Quarterly revenue by the make flag that each product had when it was ordered.
WITH edits AS (
    SELECT * FROM erp_product_update
    QUALIFY row_number() OVER (PARTITION BY product_id, modified_date ORDER BY update_id DESC) = 1
), lines AS (
    SELECT territory_id, product_id, CAST(order_date AS TIMESTAMP) AS ordered, line_total, make_flag AS first_flag
    FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id) JOIN erp_product USING (product_id)
), flagged AS (
    SELECT l.*, if(update_id IS NULL, first_flag, e.make_flag) AS flag
    FROM lines l ASOF LEFT JOIN edits e ON e.product_id = l.product_id AND l.ordered > e.modified_date
)
SELECT territory_id, CAST(date_trunc('quarter', ordered) AS DATE) AS order_quarter,
       CAST(coalesce(sum(line_total) FILTER (flag), 0) AS DECIMAL(38, 6)) AS made_revenue,
       CAST(coalesce(sum(line_total) FILTER (NOT flag), 0) AS DECIMAL(38, 6)) AS bought_revenue,
       CAST(coalesce(sum(line_total) FILTER (flag IS NULL), 0) AS DECIMAL(38, 6)) AS unknown_revenue,
       count(*) FILTER (flag IS DISTINCT FROM first_flag) AS reflagged_lines
FROM flagged
GROUP BY ALL
