-- Each employee's lowest id among those reachable through shared national ids or logins.
WITH RECURSIVE identifiers AS (
    SELECT employee_id, unnest(['national', 'login']) AS kind,
           nullif(lower(rtrim(unnest([national_id_number, login_id]), ' ')), '') AS identifier
    FROM erp_employee
), links AS MATERIALIZED (
    SELECT DISTINCT a.employee_id AS source, b.employee_id AS target
    FROM identifiers a JOIN identifiers b USING (kind, identifier)
), reachable (employee_id, reached) AS (
    SELECT employee_id, employee_id FROM erp_employee
    UNION
    SELECT employee_id, target FROM reachable JOIN links ON source = reached
)
SELECT employee_id, min(reached) AS cluster_id, count(*) OVER (PARTITION BY min(reached)) AS cluster_size
FROM reachable
GROUP BY employee_id
