SELECT CASE grouping(region_code, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'nation' END
           AS geo_level,
       region_code, city, rep_period, categ, category,
       coalesce(sum(signed), 0)::DOUBLE / 1e6 AS value, count(DISTINCT cod_budget) AS budget_count
FROM (SELECT *, cod_budget[:2] AS region_code FROM total_fund)
GROUP BY rep_period, categ, category, ROLLUP (region_code, city)
