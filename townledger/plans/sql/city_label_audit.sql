SELECT cod_budget, l.city, c.city AS listed_city,
       CASE WHEN c.city IS NULL THEN 'unlisted'
            WHEN l.city IS NULL THEN 'no_city'
            ELSE 'different'
       END AS kind,
       count(*) AS row_count, min(rep_period) AS first_period, max(rep_period) AS last_period
FROM ledger l
LEFT JOIN city_codes c ON c.value = l.cod_budget
WHERE l.city IS NULL OR c.city IS NULL OR l.city <> c.city
GROUP BY cod_budget, l.city, c.city
