-- Yearly sales at each level of the territory hierarchy.
WITH lines AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, lower(rtrim(territory_group, ' ')) AS territory_group,
           lower(rtrim(country_region_code, ' ')) AS country, territory_id,
           sales_order_id, customer_id, order_qty, line_total
    FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id) LEFT JOIN erp_territory USING (territory_id)
)
SELECT order_year, CAST(3 - grouping(territory_group) - grouping(country) - grouping(territory_id) AS INTEGER) AS depth,
       territory_group, country, territory_id,
       count(DISTINCT sales_order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS revenue
FROM lines
GROUP BY order_year, ROLLUP (territory_group, country, territory_id)
