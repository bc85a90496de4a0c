SELECT city, row_number() OVER (ORDER BY city) AS list_pos,
       min(rep_period) AS first_period, max(rep_period) AS last_period,
       count(DISTINCT rep_period) AS period_count,
       list_sort(list(DISTINCT year(rep_period)::INT)) AS report_years
FROM ledger
WHERE fund_typ = 'T' AND city IS NOT NULL
GROUP BY city
