-- Twenty steps of PageRank over products that share at least three orders.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT sales_order_id, product_id FROM erp_order_detail
), links AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target
    FROM baskets a JOIN baskets b ON b.sales_order_id = a.sales_order_id AND b.product_id <> a.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
), scores (step, product_id, neighbour_count, products, score) AS (
    SELECT 0, source, count(*), count(*) OVER (), 1 / count(*) OVER () FROM links GROUP BY source
    UNION ALL
    SELECT step + 1, target, count(*), products, 0.15 / products + 0.85 * sum(score / neighbour_count)
    FROM scores JOIN links ON source = product_id
    WHERE step < 20
    GROUP BY step, target, products
)
SELECT product_id, neighbour_count, score FROM scores WHERE step = 20
