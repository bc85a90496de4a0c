SELECT city, rep_period, categ, category, total::DOUBLE / 1e6 AS value, row_count FROM totals
