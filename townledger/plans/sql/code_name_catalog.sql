SELECT categ, code,
       first(tidy ORDER BY rep_period DESC, uses DESC, tidy) FILTER (tidy <> '') AS latest_name,
       count(DISTINCT tidy) FILTER (tidy <> '') AS name_count,
       min(rep_period) AS first_period, max(rep_period) AS last_period
FROM (
    SELECT categ, code, rep_period, trim(regexp_replace(line_name, ' +', ' ', 'g'), ' ') AS tidy,
           count(*) AS uses
    FROM ledger
    WHERE code IS NOT NULL
    GROUP BY ALL
)
GROUP BY categ, code
