WITH plans AS (
    SELECT cod_budget, cod_cons_ek, year(rep_period)::INT AS report_year, rep_period,
           max(zat_amt)::DECIMAL(18, 2) AS plan
    FROM expenses
    WHERE fund_typ = 'T' AND cod_cons_ek IS NOT NULL AND zat_amt IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *,
           rank() OVER (PARTITION BY cod_budget, cod_cons_ek, report_year ORDER BY rep_period)
           - rank() OVER (
               PARTITION BY cod_budget, cod_cons_ek, report_year, plan ORDER BY rep_period
           ) AS run
    FROM plans
)
SELECT cod_budget, cod_cons_ek, report_year, row_number() OVER line::INT AS version_no,
       min(rep_period) AS first_period, max(rep_period) AS last_period,
       plan::DOUBLE AS zat_amt, (plan - lag(plan) OVER line)::DOUBLE AS amt_change
FROM runs
GROUP BY cod_budget, cod_cons_ek, report_year, plan, run
WINDOW line AS (PARTITION BY cod_budget, cod_cons_ek, report_year ORDER BY min(rep_period))
