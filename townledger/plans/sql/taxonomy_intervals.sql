SELECT taxonomy, categ, break_end, name_type, first_code,
       CASE sign(greatest(break_start, 1) - first_code)
            WHEN 0 THEN 'ok' WHEN -1 THEN 'overlap' ELSE 'gap'
       END AS start_status,
       (SELECT count(*) FROM ledger
        WHERE ledger.categ = intervals.categ AND code BETWEEN first_code AND break_end)
           AS ledger_rows
FROM (
    SELECT *,
           greatest(lag(break_end, 1, 0) OVER (PARTITION BY taxonomy, categ ORDER BY break_end), 0)
           + 1 AS first_code
    FROM (
        SELECT 'l1' AS taxonomy, * FROM budget_categories
        UNION ALL
        SELECT 'l2', * FROM budget_categories_l2
    )
) intervals
