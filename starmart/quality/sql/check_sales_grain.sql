-- Sales keys with a null column or more than one line.
SELECT territory_id, lower(rtrim(product_number, ' ')) AS product_key, customer_id, order_date,
       count(*) AS line_count, count(DISTINCT sales_order_id) AS order_count,
       if(territory_id IS NULL OR product_key IS NULL, 'null_key', 'repeated') AS problem
FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id) JOIN erp_product USING (product_id)
GROUP BY territory_id, product_key, customer_id, order_date
HAVING count(*) > 1 OR problem = 'null_key'
