SELECT city, rep_period, categ, category,
       plan::DOUBLE / 1e6 AS planned, done::DOUBLE / 1e6 AS executed,
       CASE WHEN plan > 0 THEN 100 * done::DOUBLE / plan::DOUBLE END AS execution_pct,
       plan > 0 AND done > plan AS over_plan
FROM (
    SELECT city, rep_period, categ, category,
           sum(zat_amt::DECIMAL(18, 2)) AS plan, sum(amount) AS done
    FROM total_fund
    WHERE zat_amt IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
