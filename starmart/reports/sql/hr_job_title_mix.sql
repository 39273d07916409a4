-- Employees and genders per comparable job title.
WITH staff AS (
    SELECT job_title, lower(rtrim(gender, ' ')) AS gender, count(*) OVER (PARTITION BY job_title) AS uses
    FROM erp_employee
)
SELECT lower(rtrim(job_title, ' ')) AS title_key, first(job_title ORDER BY uses DESC, job_title) AS job_title,
       count(*) AS employee_count, count(*) FILTER (gender = 'f') AS female_count,
       count(*) FILTER (gender = 'm') AS male_count,
       count(*) FILTER (gender IS NULL OR gender NOT IN ('f', 'm')) AS other_count
FROM staff
GROUP BY title_key
