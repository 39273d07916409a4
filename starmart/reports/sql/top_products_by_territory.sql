-- The ten products with the most revenue in each territory and year.
WITH totals AS (
    SELECT territory_id, CAST(year(order_date) AS INTEGER) AS order_year, product_id, product_number,
           name AS product_name, CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS quantity,
           CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS revenue
    FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id) JOIN erp_product USING (product_id)
    GROUP BY ALL
)
SELECT territory_id, order_year, CAST(row_number() OVER ranking AS INTEGER) AS sales_rank,
       * EXCLUDE (territory_id, order_year)
FROM totals
WINDOW ranking AS (PARTITION BY territory_id, order_year ORDER BY revenue DESC, product_id)
QUALIFY sales_rank <= 10
