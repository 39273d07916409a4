-- The lines whose order, product and customer exist, unless the product's number is too long.
SELECT territory_id, product_number, customer_id, order_date, order_qty, unit_price,
       CAST(line_total AS DECIMAL(19, 4)) AS line_total
FROM erp_order_detail
JOIN erp_order_header USING (sales_order_id)
JOIN erp_product USING (product_id)
JOIN erp_customer USING (customer_id)
WHERE coalesce(length(rtrim(product_number, ' ')), 0) <= 25
