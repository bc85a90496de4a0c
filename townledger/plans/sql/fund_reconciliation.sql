SELECT categ, cod_budget, rep_period, code,
       sum(amount) FILTER (fund_typ = 'C')::DOUBLE AS general_amt,
       sum(amount) FILTER (fund_typ = 'S')::DOUBLE AS special_amt,
       sum(amount) FILTER (fund_typ = 'T')::DOUBLE AS total_amt,
       sum(IF(fund_typ = 'T', amount, -amount))::DOUBLE AS gap_amt,
       CASE WHEN total_amt IS NULL THEN 'no_total'
            WHEN coalesce(general_amt, special_amt) IS NULL THEN 'only_total'
            ELSE 'mismatch'
       END AS kind
FROM ledger
WHERE fund_typ IN ('C', 'S', 'T') AND code IS NOT NULL
GROUP BY categ, cod_budget, rep_period, code
HAVING gap_amt <> 0
