-- Lines that arrive on a later day than the first line of their sales key.
WITH arrivals AS (
    SELECT territory_id, product_id, customer_id, order_date, order_qty, line_total,
           CAST(greatest(l.modified_date, h.modified_date) AS DATE) AS arrival,
           min(arrival) OVER (PARTITION BY territory_id, product_id, customer_id, order_date) AS loaded_on
    FROM erp_order_detail l JOIN erp_order_header h USING (sales_order_id)
)
SELECT territory_id, product_id, customer_id, order_date, loaded_on, max(arrival) AS last_arrival,
       count(*) AS lost_lines, CAST(coalesce(sum(order_qty), 0) AS BIGINT) AS lost_qty,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 6)) AS lost_amount
FROM arrivals
WHERE arrival > loaded_on
GROUP BY ALL
