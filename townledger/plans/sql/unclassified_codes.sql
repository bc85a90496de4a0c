SELECT categ, code, rep_period,
       CASE WHEN code > 0 THEN 'above_last_break'
            WHEN code <= 0 THEN 'not_positive'
            ELSE 'null_code'
       END AS reason,
       count(*) AS row_count, count(DISTINCT city) AS city_count,
       coalesce(sum(amount), 0)::DOUBLE / 1e6 AS amount
FROM total_fund
WHERE category IS NULL
GROUP BY categ, code, rep_period
