WITH repaired_lines AS (
    SELECT DISTINCT categ, coalesce(c.city, l.city) AS city, rep_period, cod_budget, code,
                    category, signed, IF(code IS NULL, details, NULL)
    FROM classified l
    LEFT JOIN city_codes c ON c.value = l.cod_budget
    WHERE trim(fund_typ, ' ') IN ('T', 't', chr(1058), chr(1090))
),
repaired AS (
    SELECT city, rep_period,
           coalesce(sum(total) FILTER (
               category IN ('Tax revenues', 'Non-tax revenues', 'Incoming transfers')
           ), 0) AS total_revenues,
           coalesce(sum(total) FILTER (
               coalesce(category, '') NOT IN ('Capital revenues', 'Capex')
           ), 0) AS current_surplus
    FROM (
        SELECT city, rep_period, category,
               CASE WHEN count(signed) = count(*) THEN sum(signed) END AS total
        FROM repaired_lines
        GROUP BY city, rep_period, categ, category
    )
    GROUP BY city, rep_period
)
SELECT coalesce(a.city, b.city) AS city, coalesce(a.rep_period, b.rep_period) AS rep_period,
       a.total_revenues::DOUBLE / 1e6 AS shown_revenues,
       a.current_surplus::DOUBLE / 1e6 AS shown_surplus,
       b.total_revenues::DOUBLE / 1e6 AS repaired_revenues,
       b.current_surplus::DOUBLE / 1e6 AS repaired_surplus
FROM reports a
FULL JOIN repaired b ON a.city IS NOT DISTINCT FROM b.city AND a.rep_period = b.rep_period
WHERE a.total_revenues IS DISTINCT FROM b.total_revenues
   OR a.current_surplus IS DISTINCT FROM b.current_surplus
