SELECT unnest(['revenues', 'current_surplus', 'overlay']) AS output_name,
       unnest([1, 1, 2]) * count(*) AS row_count, count(DISTINCT city) AS city_count
FROM reports
UNION ALL
SELECT 'bridge', count(*), count(DISTINCT city)
FROM bars
WHERE base_year = 2021 AND selected_year = 2024
UNION ALL
SELECT 'ranking', count(*), count(DISTINCT city)
FROM ranked
WHERE indicator = 'income' AND selected_year = 2024
