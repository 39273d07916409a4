-- The date dimension after two runs in which null matches nothing.
WITH first_seen AS (
    SELECT order_date, due_date, ship_date, if(min(modified_date) < TIMESTAMP '2014-01-01', 1, 2) AS run
    FROM erp_order_header
    GROUP BY ALL
), date_rows AS (
    SELECT * FROM first_seen
    UNION ALL
    SELECT order_date, due_date, ship_date, 2 FROM first_seen WHERE run = 1 AND (due_date IS NULL OR ship_date IS NULL)
)
SELECT row_number() OVER (ORDER BY run, order_date, due_date NULLS FIRST, ship_date NULLS FIRST) AS date_id,
       order_date, due_date, ship_date, run AS load_run
FROM date_rows
