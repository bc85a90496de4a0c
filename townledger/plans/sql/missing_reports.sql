WITH sent AS (
    SELECT city, rep_period, list(DISTINCT categ) AS categs
    FROM ledger
    WHERE fund_typ = 'T' AND city IS NOT NULL
    GROUP BY ALL
),
expected AS (
    SELECT city,
           unnest(generate_series(
               min(rep_period), (SELECT max(rep_period) FROM sent), INTERVAL 1 MONTH
           ))::DATE AS rep_period
    FROM sent
    GROUP BY city
)
SELECT city, rep_period,
       CASE categs[1] WHEN 'INC' THEN 'expenses' WHEN 'EXP' THEN 'incomes' ELSE 'both' END
           AS missing_side,
       (SELECT max(s.rep_period) FROM sent s
        WHERE s.city = e.city AND s.rep_period < e.rep_period AND len(s.categs) = 2)
           AS last_complete
FROM expected e
LEFT JOIN sent USING (city, rep_period)
WHERE len(categs) IS DISTINCT FROM 2
