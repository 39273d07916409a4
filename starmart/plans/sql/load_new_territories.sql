-- The territories that fit, with the first run that saw each.
SELECT territory_id, name, country_region_code AS country, territory_group,
       if(modified_date < TIMESTAMP '2014-01-01', 1, 2) AS load_run
FROM erp_territory
WHERE coalesce(length(rtrim(name, ' ')), 0) <= 50
  AND coalesce(length(rtrim(country_region_code, ' ')), 0) <= 10
  AND coalesce(length(rtrim(territory_group, ' ')), 0) <= 50
