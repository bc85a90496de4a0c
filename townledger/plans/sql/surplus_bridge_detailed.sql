SELECT city, categ, category, row_number() OVER bridge::INT AS pos,
       base::DOUBLE / 1e6 AS base_value, selected::DOUBLE / 1e6 AS current_value,
       (selected - base)::DOUBLE / 1e6 AS value_change,
       (sum(base) OVER (PARTITION BY city) + sum(selected - base) OVER bridge)::DOUBLE / 1e6 AS accu
FROM (
    SELECT city, categ, detailed_category AS category, sum(base) AS base, sum(selected) AS selected
    FROM bridged_lines
    GROUP BY city, categ, detailed_category
)
LEFT JOIN (
    SELECT categ, name_type AS category, min(break_end) AS first_end
    FROM budget_categories_l2
    GROUP BY ALL
) USING (categ, category)
WINDOW bridge AS (PARTITION BY city ORDER BY categ DESC, first_end NULLS LAST)
