-- Sets of two to four products that enough baskets contain, grown one product at a time.
WITH baskets AS (
    SELECT DISTINCT sales_order_id, product_id FROM erp_order_detail
), counted AS (
    SELECT *, (SELECT count(DISTINCT sales_order_id) FROM baskets) AS all_orders FROM baskets
), singles AS (
    SELECT *, [product_id] AS product_ids FROM counted
    QUALIFY count(*) OVER (PARTITION BY product_id) >= greatest(10, all_orders / 2000)
), pairs AS (
    SELECT s.sales_order_id, s.all_orders, list_append(s.product_ids, p.product_id) AS product_ids
    FROM singles s JOIN singles p ON p.sales_order_id = s.sales_order_id AND p.product_id > s.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, p.product_id) >= greatest(10, s.all_orders / 2000)
), triples AS (
    SELECT s.sales_order_id, s.all_orders, list_append(s.product_ids, p.product_id) AS product_ids
    FROM pairs s JOIN singles p ON p.sales_order_id = s.sales_order_id AND p.product_id > s.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, p.product_id) >= greatest(10, s.all_orders / 2000)
), quadruples AS (
    SELECT s.sales_order_id, s.all_orders, list_append(s.product_ids, p.product_id) AS product_ids
    FROM triples s JOIN singles p ON p.sales_order_id = s.sales_order_id AND p.product_id > s.product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.product_ids, p.product_id) >= greatest(10, s.all_orders / 2000)
)
SELECT product_ids, CAST(len(product_ids) AS INTEGER) AS set_size, count(*) AS order_count,
       count(*) / all_orders AS support
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples UNION ALL SELECT * FROM quadruples)
GROUP BY product_ids, all_orders
