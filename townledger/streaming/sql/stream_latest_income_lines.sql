SELECT cod_budget, rep_period, fund_typ, cod_inco, revision_id, city, withdrawn, fakt_amt,
       revision_count
FROM winning_revisions
