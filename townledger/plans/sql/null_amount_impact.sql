SELECT city, rep_period, categ, category, count(*) AS row_count,
       count(*) - count(amount) AS null_count,
       coalesce(sum(signed), 0)::DOUBLE / 1e6 AS hidden_value,
       min(cod_budget) FILTER (amount IS NULL) AS first_budget, is_current AS affects_surplus
FROM total_fund
GROUP BY city, rep_period, categ, category, is_current
HAVING null_count > 0
