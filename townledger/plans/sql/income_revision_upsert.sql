SELECT city, rep_period, fund_typ, cod_budget, cod_inco, zat_amt, fakt_amt, revision_id
FROM corrected_incomes
