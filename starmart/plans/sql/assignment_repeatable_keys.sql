-- Every history row, numbered by its load and then by its values.
SELECT row_number() OVER (
           ORDER BY load_run, employee_id, department_id NULLS FIRST, start_date NULLS FIRST,
                    end_date NULLS FIRST, modified_date
       ) AS fact_id,
       *
FROM (SELECT *, if(modified_date < TIMESTAMP '2014-01-01', 1, 2) AS load_run FROM erp_department_history)
