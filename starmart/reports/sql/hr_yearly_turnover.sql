-- Each department's staff on 1 January compared with the next 1 January.
WITH years AS (
    SELECT CAST(unnest(generate_series(year(min(start_date)), 2015)) AS INTEGER) AS y FROM erp_department_history
), staff AS (
    SELECT DISTINCT employee_id, department_id, y
    FROM erp_department_history h JOIN erp_employee e USING (employee_id) JOIN erp_department d USING (department_id)
    JOIN years ON make_date(y, 1, 1) BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
), compared AS (
    SELECT department_id, report_year, opening, closing, employed
    FROM (SELECT employee_id, department_id, y AS report_year, true AS opening FROM staff)
    FULL JOIN (SELECT employee_id, department_id, y - 1 AS report_year, true AS closing FROM staff)
        USING (employee_id, department_id, report_year)
    LEFT JOIN (SELECT DISTINCT employee_id, y - 1 AS report_year, true AS employed FROM staff)
        USING (employee_id, report_year)
)
SELECT department_id, report_year, count(opening) AS opening_count,
       count(opening) FILTER (closing) AS stayed_count,
       count(opening) FILTER (closing IS NULL AND employed) AS moved_count,
       count(opening) FILTER (employed IS NULL) AS left_count,
       count(closing) FILTER (opening IS NULL) AS joined_count,
       count(opening) FILTER (closing IS NULL) / nullif(count(opening), 0) AS turnover_rate
FROM compared
WHERE report_year <= 2014
GROUP BY ALL
