SELECT city, rep_period,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DOUBLE / 1e6 AS granted,
       coalesce(-sum(amount) FILTER (amount < 0), 0)::DOUBLE / 1e6 AS repaid,
       coalesce(sum(amount), 0)::DOUBLE / 1e6 AS net_lent,
       count(DISTINCT cod_budget) AS budget_count
FROM financing_lines
WHERE dataset = 'credits' AND fund_typ = 'T' AND rep_period IS NOT NULL
GROUP BY city, rep_period
