SELECT city,
       row_number() OVER (
           PARTITION BY city ORDER BY abs(sum(selected - base)) DESC, categ = 'INC', code
       )::INT AS rank_pos,
       categ, code, category, sum(selected - base)::DOUBLE / 1e6 AS value_change
FROM bridged_lines
WHERE code IS NOT NULL
GROUP BY city, categ, code, category
HAVING sum(selected - base) <> 0
QUALIFY rank_pos <= 5
