-- Pairs of products on at least three orders, with their lift.
WITH baskets AS (
    SELECT DISTINCT sales_order_id, product_id FROM erp_order_detail
), products AS (
    SELECT product_id, count(*) AS orders FROM baskets GROUP BY ALL
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM baskets a JOIN baskets b ON b.sales_order_id = a.sales_order_id AND b.product_id > a.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT pairs.*, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders * (SELECT count(DISTINCT sales_order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
