SELECT categ, city, year(rep_period)::INT AS report_year, count(*) AS row_count,
       count(*) FILTER (checkable) AS checkable_count,
       count(*) FILTER (checkable AND done_corr_year_pct IS NULL) AS missing_count,
       count(*) FILTER (gap > 0.01) AS wrong_count, max(gap) FILTER (gap > 0.01) AS worst_gap
FROM (
    SELECT *, fakt_amt IS NOT NULL AND zat_amt <> 0 AS checkable,
           CASE WHEN checkable THEN abs(done_corr_year_pct - 100 * fakt_amt / zat_amt) END AS gap
    FROM ledger
)
GROUP BY ALL
