SELECT categ, cod_budget, rep_period, fund_typ, code, count(*) AS row_count,
       CASE WHEN count(DISTINCT [amount]) = 1 THEN 'repeat' ELSE 'conflict' END AS kind,
       (sum(amount) - max(amount))::DOUBLE AS excess_amt
FROM ledger
WHERE code IS NOT NULL
GROUP BY categ, cod_budget, rep_period, fund_typ, code
HAVING count(*) > 1
