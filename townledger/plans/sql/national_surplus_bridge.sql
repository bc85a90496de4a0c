WITH latest AS (SELECT max(rep_period) AS period FROM reports WHERE year(rep_period) = 2024),
now AS (FROM totals WHERE rep_period = (SELECT period FROM latest)),
past AS (FROM totals WHERE rep_period = (SELECT make_date(2021, month(period), 1) FROM latest)),
parts AS (
    SELECT unnest(['base', 'left', 'entered', 'current']) AS kind, NULL AS category,
           true AS is_current, 0 AS total
    FROM latest WHERE period IS NOT NULL
    UNION ALL SELECT 'base', NULL, is_current, total FROM past
    UNION ALL SELECT 'current', NULL, is_current, total FROM now
    UNION ALL SELECT 'left', NULL, is_current, -total
              FROM past ANTI JOIN now ON past.city IS NOT DISTINCT FROM now.city
    UNION ALL SELECT 'entered', NULL, is_current, total
              FROM now ANTI JOIN past ON past.city IS NOT DISTINCT FROM now.city
    UNION ALL SELECT 'category', category, is_current, -total
              FROM past SEMI JOIN now ON past.city IS NOT DISTINCT FROM now.city
    UNION ALL SELECT 'category', category, is_current, total
              FROM now SEMI JOIN past ON past.city IS NOT DISTINCT FROM now.city
)
SELECT kind, category, coalesce(sum(total), 0)::DOUBLE / 1e6 AS value
FROM parts
WHERE is_current
GROUP BY kind, category
