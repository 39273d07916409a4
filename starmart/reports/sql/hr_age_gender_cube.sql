-- Employees in post on the reporting date, by every subset of group, gender and age band.
WITH staff AS (
    SELECT employee_id, lower(rtrim(group_name, ' ')) AS group_name, lower(rtrim(gender, ' ')) AS gender,
           CAST(floor((2014 - year(birth_date)) / 10) * 10 AS INTEGER) AS age_band
    FROM erp_department_history h JOIN erp_employee e USING (employee_id) JOIN erp_department d USING (department_id)
    WHERE DATE '2014-12-26' BETWEEN start_date AND coalesce(end_date, DATE '2014-12-26')
)
SELECT CAST(grouping(group_name, gender, age_band) AS INTEGER) AS total_mask, group_name, gender, age_band,
       count(DISTINCT employee_id) AS employee_count
FROM staff
GROUP BY CUBE (group_name, gender, age_band)
HAVING count(*) > 0
