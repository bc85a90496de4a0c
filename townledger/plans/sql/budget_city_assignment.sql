SELECT * EXCLUDE (zat_amt, amount),
       CASE WHEN rep_period IS NULL THEN 'bad_period'
            WHEN city IS NULL THEN 'unknown_budget'
            ELSE 'ok'
       END AS status
FROM financing_lines
