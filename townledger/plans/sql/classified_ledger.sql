SELECT categ, city, rep_period, fund_typ, cod_budget, code, fakt_amt, category, detailed_category
FROM classified
