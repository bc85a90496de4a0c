WITH amounts AS (
    SELECT categ, cod_budget, code, year(rep_period) AS year, rep_period, max(amount) AS amount
    FROM ledger
    WHERE fund_typ = 'T' AND code IS NOT NULL AND fakt_amt IS NOT NULL
    GROUP BY ALL
)
SELECT categ, cod_budget, code, now.rep_period, past.rep_period AS previous_period,
       now.amount::DOUBLE AS fakt_amt, past.amount::DOUBLE AS previous_amt,
       (past.amount - now.amount)::DOUBLE AS fall_amt
FROM amounts now
ASOF JOIN (SELECT *, rep_period + 1 AS since FROM amounts) past(c, b, k, y)
       ON c = categ AND b = cod_budget AND k = code AND y = year AND since <= now.rep_period
WHERE past.amount > greatest(now.amount, 0)
