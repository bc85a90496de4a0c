SELECT city, report_month, pos, bar, value, accu,
       CASE WHEN bar = 'current' THEN 0 ELSE coalesce(lag(accu) OVER bridge, 0) END AS prior,
       lead(bar) OVER bridge AS next_bar,
       CASE WHEN bar IN ('base', 'current') THEN 'Total'
            WHEN value >= 0 THEN 'Increase'
            ELSE 'Decrease'
       END AS direction
FROM bars
WHERE base_year = 2021 AND selected_year = 2024
WINDOW bridge AS (PARTITION BY city ORDER BY pos)
