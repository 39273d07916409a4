-- Yearly batches of assignments, and the size of the fact after each.
WITH batches AS (
    SELECT CAST(year(h.modified_date) AS INTEGER) AS batch_year, count(*) AS offered_rows,
           count(*) FILTER (start_date IS NULL) AS bad_rows
    FROM erp_department_history h JOIN erp_employee e USING (employee_id) JOIN erp_department USING (department_id)
    GROUP BY ALL
)
SELECT *, bad_rows = 0 AS committed,
       CAST(sum(if(bad_rows = 0, offered_rows, 0)) OVER (ORDER BY batch_year) AS BIGINT) AS fact_rows
FROM batches
