SELECT city, report_year, code AS cod_fina,
       coalesce(sum(zat_amt::DECIMAL(18, 2)), 0)::DOUBLE / 1e6 AS planned,
       coalesce(sum(amount), 0)::DOUBLE / 1e6 AS executed,
       sum(coalesce(sum(amount), 0)) OVER (PARTITION BY city, code ORDER BY report_year)::DOUBLE
           / 1e6 AS cumulative
FROM (
    SELECT *, year(rep_period)::INT AS report_year
    FROM financing_lines
    WHERE dataset = 'financing_debts' AND fund_typ = 'T' AND code IS NOT NULL
    QUALIFY rep_period = max(rep_period) OVER (PARTITION BY cod_budget, report_year)
)
WHERE city IS NOT NULL
GROUP BY city, report_year, code
