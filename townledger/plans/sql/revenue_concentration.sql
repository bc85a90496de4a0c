WITH latest AS (
    FROM ledger
    WHERE categ = 'INC' AND fund_typ = 'T'
      AND city IS NOT NULL AND code IS NOT NULL AND amount IS NOT NULL
    QUALIFY rep_period = max(rep_period) OVER (PARTITION BY city, year(rep_period))
),
sources AS (
    SELECT city, rep_period, code, sum(amount) AS part, sum(part) OVER report AS whole,
           row_number() OVER by_size AS place, sum(part) OVER by_size AS reached
    FROM latest
    GROUP BY city, rep_period, code
    HAVING part > 0
    WINDOW report AS (PARTITION BY city, rep_period),
           by_size AS (PARTITION BY city, rep_period ORDER BY part DESC, code)
)
SELECT city, rep_period, count(*) AS source_count, arg_min(code, place) AS top_code,
       max(part::DOUBLE / whole::DOUBLE) AS top_share,
       sum((part::DOUBLE / whole::DOUBLE) ** 2) AS concentration,
       min(place) FILTER (reached * 5 >= whole * 4) AS sources_to_80
FROM sources
GROUP BY city, rep_period
