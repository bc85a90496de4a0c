SELECT *, max(city_month) OVER (PARTITION BY report_year) AS overall_month,
       overall_month - city_month AS months_behind, months_behind = 0 AS is_current
FROM (
    SELECT city, year(rep_period)::INT AS report_year, max(month(rep_period))::INT AS city_month
    FROM ledger
    WHERE fund_typ = 'T'
    GROUP BY ALL
)
