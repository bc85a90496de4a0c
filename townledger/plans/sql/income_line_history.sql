SELECT revision_id, cod_budget, rep_period, fund_typ, cod_inco,
       row_number() OVER line::INT AS version_no,
       received_at AS valid_from, lead(received_at) OVER line AS valid_to, withdrawn, fakt_amt,
       valid_to IS NULL AND NOT withdrawn AS is_current
FROM distinct_revisions
WHERE revision_id IN (
    SELECT max(revision_id) FROM income_revisions
    GROUP BY cod_budget, rep_period, fund_typ, cod_inco, received_at
)
WINDOW line AS (PARTITION BY cod_budget, rep_period, fund_typ, cod_inco ORDER BY received_at)
