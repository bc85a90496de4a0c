SELECT city, rep_period, categ, category, category_pos, total::DOUBLE / 1e6 AS value
FROM totals
LEFT JOIN (
    SELECT categ, name_type AS category,
           row_number() OVER (ORDER BY categ = 'EXP', min(break_end))::INT AS category_pos
    FROM budget_categories
    GROUP BY categ, name_type
) USING (categ, category)
