SELECT city, rep_period, categ, category, total::DOUBLE / 1e6 AS value,
       lag(rep_period) OVER series AS previous_period,
       lag(total) OVER series::DOUBLE / 1e6 AS previous_value,
       (total - lag(total) OVER series)::DOUBLE / 1e6 AS value_change
FROM totals
WINDOW series AS (PARTITION BY city, categ, category, month(rep_period) ORDER BY rep_period)
