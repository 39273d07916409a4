-- Lines that are equal in every column, and their surplus.
SELECT *, order_qty * (copies - 1) AS surplus_qty,
       CAST(line_total * CAST(copies - 1 AS DECIMAL(12, 0)) AS DECIMAL(38, 6)) AS surplus_amount
FROM (SELECT *, count(*) AS copies FROM erp_order_detail GROUP BY ALL)
WHERE copies > 1
