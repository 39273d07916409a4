-- The whole assignment history, which staging doesn't filter.
SELECT * FROM erp_department_history
