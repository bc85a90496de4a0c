SELECT cod_budget, rep_period,
       sum(amount) FILTER (dataset = 'INC')::DOUBLE AS income_amt,
       sum(amount) FILTER (dataset = 'EXP')::DOUBLE AS expense_amt,
       sum(amount) FILTER (dataset = 'credits')::DOUBLE AS lending_amt,
       sum(amount) FILTER (dataset = 'financing_debts')::DOUBLE AS financing_amt,
       coalesce(sum(IF(dataset IN ('EXP', 'credits'), -amount, amount)), 0)::DOUBLE AS gap_amt,
       CASE WHEN income_amt + expense_amt + financing_amt IS NULL THEN 'incomplete'
            WHEN gap_amt = 0 THEN 'balanced'
            ELSE 'unbalanced'
       END AS status
FROM (SELECT *, categ AS dataset FROM ledger UNION ALL BY NAME FROM financing_lines)
WHERE fund_typ = 'T' AND rep_period IS NOT NULL
GROUP BY cod_budget, rep_period
