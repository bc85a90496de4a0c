WITH early_winners AS (
    FROM distinct_revisions
    WHERE received_at < TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY cod_budget, rep_period, fund_typ, cod_inco
        ORDER BY received_at DESC, revision_id DESC
    ) = 1
),
ledgers AS (
    SELECT 'original' AS state, * FROM incomes
    UNION ALL BY NAME
    SELECT 'asof' AS state, * FROM incomes
    ANTI JOIN early_winners USING (cod_budget, rep_period, fund_typ, cod_inco)
    UNION ALL BY NAME
    SELECT 'asof' AS state, * FROM early_winners WHERE NOT withdrawn
    UNION ALL BY NAME
    SELECT 'final' AS state, * FROM corrected_incomes
    UNION ALL BY NAME
    SELECT 'feed' AS state, * FROM distinct_revisions
),
sums AS (
    SELECT cod_budget, rep_period,
           coalesce(sum(fakt_amt::DECIMAL(18, 2)) FILTER (state = 'original'), 0) AS at_first,
           coalesce(sum(fakt_amt::DECIMAL(18, 2)) FILTER (state = 'asof'), 0) AS by_2023,
           coalesce(sum(fakt_amt::DECIMAL(18, 2)) FILTER (state = 'final'), 0) AS at_last,
           count(*) FILTER (state = 'feed') AS revisions
    FROM ledgers
    WHERE fund_typ = 'T'
    GROUP BY cod_budget, rep_period
)
SELECT cod_budget, rep_period, at_first::DOUBLE AS original_amt, by_2023::DOUBLE AS asof_amt,
       at_last::DOUBLE AS final_amt, (at_last - at_first)::DOUBLE AS amt_change,
       revisions AS revision_count
FROM sums
WHERE revisions > 0
