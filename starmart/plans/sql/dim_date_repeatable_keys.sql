-- Each date triple once, numbered by the run that first saw it and then by its dates.
WITH first_seen AS (
    SELECT order_date, due_date, ship_date, if(min(modified_date) < TIMESTAMP '2014-01-01', 1, 2) AS run
    FROM erp_order_header
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY run, order_date, due_date NULLS FIRST, ship_date NULLS FIRST) AS date_id,
       order_date, due_date, ship_date, run AS load_run
FROM first_seen
