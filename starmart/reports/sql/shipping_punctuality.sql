-- Shipment counts and lead times per territory and month.
WITH months AS (
    SELECT territory_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS order_count,
           count(*) FILTER (ship_date IS NULL) AS unshipped_count,
           count(*) FILTER (ship_date < order_date) AS backdated_count,
           count(*) FILTER (ship_date > due_date) AS late_count,
           list_sort(list(CAST(ship_date - order_date AS INTEGER)) FILTER (ship_date >= order_date)) AS leads
    FROM erp_order_header
    GROUP BY ALL
)
SELECT * EXCLUDE (leads), list_avg(leads) AS mean_lead_days,
       leads[(len(leads) + 1) // 2] AS median_lead_days, leads[(len(leads) * 95 + 99) // 100] AS p95_lead_days
FROM months
