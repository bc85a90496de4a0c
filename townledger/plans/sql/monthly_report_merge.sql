WITH stored AS (
    SELECT IF(categ = 'INC', 'INCOMES', 'EXPENSES') AS budget_item, cod_budget, rep_period,
           count(*) AS row_count, coalesce(sum(amount) FILTER (fund_typ = 'T'), 0) AS total
    FROM ledger
    GROUP BY ALL
),
received AS (
    SELECT budget_item, cod_budget, rep_period, file_id, count(*) AS row_count,
           coalesce(sum(try_cast(fakt_amt AS DECIMAL(28, 2))) FILTER (fund_typ = 'T'), 0) AS total
    FROM file_lines
    WHERE reason IS NULL AND budget_item IN ('INCOMES', 'EXPENSES')
    GROUP BY budget_item, cod_budget, rep_period, file_id, received_at
    QUALIFY row_number() OVER (
        PARTITION BY budget_item, cod_budget, rep_period ORDER BY received_at DESC, file_id DESC
    ) = 1
)
SELECT budget_item, cod_budget, rep_period, file_id,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN stored.row_count IS NULL THEN 'added'
            ELSE 'replaced'
       END AS merge_action,
       coalesce(received.row_count, stored.row_count) AS row_count,
       coalesce(received.total, stored.total)::DOUBLE AS total_amt
FROM stored
FULL JOIN received USING (budget_item, cod_budget, rep_period)
