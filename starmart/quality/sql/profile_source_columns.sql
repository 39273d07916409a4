-- Counts and text lengths of every source column. Values are read as text, which keeps them distinct.
WITH cells (table_name, column_name, content) AS (
    SELECT 'erp_employee', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_employee)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_department', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_department)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_department_history', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_department_history)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_product', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_product)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_person', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_person)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_customer', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_customer)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_territory', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_territory)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_order_header', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_order_header)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_order_detail', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_order_detail)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       count(cells.table_name) - count(content) AS null_count,
       count(DISTINCT lower(rtrim(content, ' '))) AS distinct_count,
       CAST(max(length(rtrim(content, ' '))) FILTER (data_type = 'VARCHAR') AS INTEGER) AS max_length
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE starts_with(table_name, 'erp_') AND NOT ends_with(table_name, '_update')
GROUP BY ALL
