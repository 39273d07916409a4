-- The sales report with sums rounded to money and lines counted under every triple of their day.
WITH products AS (
    SELECT lower(rtrim(product_number, ' ')) AS number_key, product_number, name AS product_name
    FROM erp_product
    WHERE length(rtrim(product_number, ' ')) <= 25
      AND coalesce(length(rtrim(name, ' ')), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY number_key ORDER BY product_id) = 1
), customers AS (
    SELECT customer_id, first_name, last_name
    FROM erp_customer JOIN erp_person USING (person_id)
    WHERE coalesce(length(rtrim(title, ' ')), 0) <= 10
      AND coalesce(length(rtrim(first_name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(middle_name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(last_name, ' ')), 0) <= 50
), territories AS (
    SELECT territory_id, name AS territory_name, country_region_code AS country, territory_group
    FROM erp_territory
    WHERE coalesce(length(rtrim(name, ' ')), 0) <= 50
      AND coalesce(length(rtrim(country_region_code, ' ')), 0) <= 10
      AND coalesce(length(rtrim(territory_group, ' ')), 0) <= 50
), lines AS (
    SELECT t.*, n.product_number, n.product_name, c.*, h.order_date, h.due_date, h.ship_date,
           l.order_qty, l.unit_price, l.line_total
    FROM erp_order_detail l
    JOIN erp_order_header h ON h.sales_order_id = l.sales_order_id
    JOIN erp_product p ON p.product_id = l.product_id
    JOIN products n ON n.number_key = lower(rtrim(p.product_number, ' '))
    JOIN customers c ON c.customer_id = h.customer_id
    JOIN territories t ON t.territory_id = h.territory_id
), triples AS (
    SELECT DISTINCT order_date, due_date, ship_date FROM erp_order_header
)
SELECT territory_id, territory_name, country, territory_group, product_number, product_name,
       customer_id, first_name, last_name, d.order_date, d.due_date, d.ship_date,
       CAST(sum(order_qty) AS BIGINT) AS total_order_qty,
       CAST(sum(line_total) AS DECIMAL(19, 4)) AS total_sales,
       CAST(CAST(sum(unit_price) * 10000 AS HUGEINT) // nullif(count(unit_price), 0) * 0.0001 AS DECIMAL(19, 4))
           AS unit_price
FROM lines l JOIN triples d ON d.order_date = l.order_date
GROUP BY ALL
