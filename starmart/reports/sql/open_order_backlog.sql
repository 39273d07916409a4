-- Every day on which each order is open, counted per territory.
WITH orders AS (
    SELECT sales_order_id, territory_id, order_date, due_date, ship_date, sum(line_total) AS amount
    FROM erp_order_header h LEFT JOIN erp_order_detail l USING (sales_order_id)
    GROUP BY ALL
), open_days AS (
    SELECT *, order_date + CAST(unnest(range(
               least(ship_date, (SELECT max(order_date) + 1 FROM erp_order_header)) - order_date
           )) AS INTEGER) AS snapshot_date
    FROM orders
)
SELECT territory_id, snapshot_date, count(*) AS open_orders,
       count(*) FILTER (due_date < snapshot_date) AS overdue_orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 6)) AS open_amount
FROM open_days
GROUP BY ALL
