SELECT city, rep_period, category,
       CASE WHEN count(fakt_amt) = count(*) THEN sum(fakt_amt::DECIMAL(18, 2))::DOUBLE / 1e6 END
           AS value,
       count(*) AS row_count
FROM (
    SELECT *,
           (SELECT arg_min(name_type, break_end) FROM budget_categories
            WHERE categ = 'INC' AND cod_inco BETWEEN 1 AND break_end) AS category
    FROM corrected_incomes
    WHERE fund_typ = 'T'
)
GROUP BY city, rep_period, category
