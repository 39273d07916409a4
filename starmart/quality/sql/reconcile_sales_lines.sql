-- Each line's outcome, counted and summed per month of entry.
WITH loadable AS (
    SELECT DISTINCT lower(rtrim(product_number, ' ')) AS number_key
    FROM erp_product
    WHERE length(rtrim(product_number, ' ')) <= 25 AND coalesce(length(rtrim(name, ' ')), 0) <= 50
)
SELECT CAST(date_trunc('month', l.modified_date) AS DATE) AS entry_month,
       CASE WHEN h.sales_order_id IS NULL THEN 'no_order'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN n.person_id IS NULL THEN 'no_person'
            WHEN t.territory_id IS NULL THEN 'no_territory'
            WHEN NOT (coalesce(length(rtrim(title, ' ')), 0) <= 10
                      AND coalesce(length(rtrim(first_name, ' ')), 0) <= 50
                      AND coalesce(length(rtrim(middle_name, ' ')), 0) <= 50
                      AND coalesce(length(rtrim(last_name, ' ')), 0) <= 50) THEN 'bad_customer'
            WHEN NOT (coalesce(length(rtrim(t.name, ' ')), 0) <= 50
                      AND coalesce(length(rtrim(country_region_code, ' ')), 0) <= 10
                      AND coalesce(length(rtrim(territory_group, ' ')), 0) <= 50) THEN 'bad_territory'
            WHEN number_key IS NULL THEN 'bad_product'
            ELSE 'loaded' END AS outcome,
       count(*) AS line_count, CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS amount
FROM erp_order_detail l
LEFT JOIN erp_order_header h ON h.sales_order_id = l.sales_order_id
LEFT JOIN erp_product p ON p.product_id = l.product_id
LEFT JOIN loadable ON number_key = lower(rtrim(p.product_number, ' '))
LEFT JOIN erp_customer c ON c.customer_id = h.customer_id
LEFT JOIN erp_person n ON n.person_id = c.person_id
LEFT JOIN erp_territory t ON t.territory_id = h.territory_id
GROUP BY ALL
