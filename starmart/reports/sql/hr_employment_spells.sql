-- Spells of service. One opens at each start whose previous day no row of the employee covers.
WITH periods AS (
    SELECT employee_id, department_id, start_date, coalesce(end_date, DATE '2014-12-26') AS last_day
    FROM erp_department_history
    WHERE start_date <= last_day
), openings AS (
    SELECT DISTINCT employee_id, start_date AS spell_start
    FROM periods p
    ANTI JOIN periods o ON o.employee_id = p.employee_id AND p.start_date - 1 BETWEEN o.start_date AND o.last_day
), spells AS (
    SELECT p.employee_id, spell_start, max(last_day) AS spell_end, count(DISTINCT department_id) AS department_count
    FROM periods p ASOF JOIN openings o ON o.employee_id = p.employee_id AND p.start_date >= o.spell_start
    GROUP BY ALL
)
SELECT employee_id, CAST(row_number() OVER (PARTITION BY employee_id ORDER BY spell_start) AS INTEGER) AS spell_number,
       spell_start, spell_end, department_count,
       CAST((spell_end - spell_start) / 365.0 AS DECIMAL(5, 1)) AS years_worked
FROM spells
