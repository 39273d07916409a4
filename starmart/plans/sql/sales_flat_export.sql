-- Every line with whatever is known about its order, product, territory and customer.
SELECT l.sales_order_id, l.product_id, CAST(year(order_date) AS INTEGER) AS order_year,
       h.territory_id, t.name AS territory_name, country_region_code AS country, territory_group,
       product_number, p.name AS product_name, c.customer_id, first_name, last_name,
       order_date, due_date, ship_date, order_qty, unit_price, line_total
FROM erp_order_detail l
LEFT JOIN erp_order_header h ON h.sales_order_id = l.sales_order_id
LEFT JOIN erp_product p ON p.product_id = l.product_id
LEFT JOIN erp_territory t ON t.territory_id = h.territory_id
LEFT JOIN (
    SELECT customer_id, first_name, last_name FROM erp_customer JOIN erp_person USING (person_id)
) c ON c.customer_id = h.customer_id
