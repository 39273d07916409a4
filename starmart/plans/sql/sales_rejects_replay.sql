-- Each line that had to wait, from the first run that saw it and the first that saw each of its references.
WITH saved AS (
    SELECT l.sales_order_id, l.product_id, l.order_qty, l.line_total,
           list_transform(
               [l.modified_date, h.modified_date, p.modified_date, c.modified_date, n.modified_date, t.modified_date],
               lambda saved: CASE WHEN saved < TIMESTAMP '2014-01-01' THEN 1 WHEN saved < TIMESTAMP '2014-07-01' THEN 2
                                  WHEN saved IS NOT NULL THEN 3 ELSE 4 END) AS runs
    FROM erp_order_detail l
    LEFT JOIN erp_order_header h ON h.sales_order_id = l.sales_order_id
    LEFT JOIN erp_product p ON p.product_id = l.product_id
    LEFT JOIN erp_customer c ON c.customer_id = h.customer_id
    LEFT JOIN erp_person n ON n.person_id = c.person_id
    LEFT JOIN erp_territory t ON t.territory_id = h.territory_id
), tried AS (
    SELECT *, list_transform([1, 2, 3], lambda run: CASE
        WHEN runs[2] > run THEN 'no_order' WHEN runs[3] > run THEN 'no_product' WHEN runs[4] > run THEN 'no_customer'
        WHEN runs[5] > run THEN 'no_person' WHEN runs[6] > run THEN 'no_territory' END) AS reasons
    FROM saved
)
SELECT sales_order_id, product_id, order_qty, line_total, runs[1] AS held_run, reasons[runs[1]] AS first_reason,
       nullif(list_max(runs), 4) AS released_run, reasons[3] AS open_reason
FROM tried
WHERE list_max(runs) > runs[1]
