SELECT file_id, line_no, budget_item, city, rep_period, fund_typ, cod_budget, code,
       zat_amt, fakt_amt
FROM file_lines
LEFT JOIN city_codes ON value = cod_budget
WHERE reason IS NULL
