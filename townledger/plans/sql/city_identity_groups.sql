WITH RECURSIVE links AS (
    SELECT city, cod_budget FROM ledger WHERE city IS NOT NULL
    UNION
    SELECT city, value FROM city_codes
),
reachable(city, other) AS (
    SELECT city, city FROM links
    UNION
    SELECT r.city, b.city
    FROM reachable r
    JOIN links a ON a.city = r.other
    JOIN links b ON b.cod_budget = a.cod_budget
)
SELECT r.city, min(other) AS group_city, count(DISTINCT other) AS name_count,
       count(DISTINCT cod_budget) AS code_count
FROM reachable r
JOIN links ON links.city = r.other
GROUP BY r.city
