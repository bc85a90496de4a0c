WITH exported AS (
    SELECT budget_item[:3] AS categ, city, rep_period, fund_typ, cod_budget, code, fakt_amt,
           received_at
    FROM file_lines
    LEFT JOIN city_codes ON value = cod_budget
    WHERE reason IS NULL AND budget_item IN ('INCOMES', 'EXPENSES')
    QUALIFY rank() OVER (
        PARTITION BY budget_item, cod_budget, rep_period ORDER BY received_at DESC, file_id DESC
    ) = 1
),
merged AS (
    SELECT * FROM ledger ANTI JOIN exported USING (categ, cod_budget, rep_period)
    UNION ALL BY NAME
    SELECT * FROM exported
),
in_force AS (
    SELECT *, 'INC' AS categ, cod_inco AS code
    FROM distinct_revisions r
    WHERE NOT EXISTS (
        FROM exported e
        WHERE e.categ = 'INC' AND e.cod_budget = r.cod_budget AND e.rep_period = r.rep_period
          AND e.received_at >= r.received_at
    )
    QUALIFY row_number() OVER (
        PARTITION BY cod_budget, rep_period, fund_typ, cod_inco
        ORDER BY received_at DESC, revision_id DESC
    ) = 1
),
closed AS (
    SELECT *,
           (SELECT arg_min(name_type, break_end) FROM budget_categories c
            WHERE c.categ = l.categ AND l.code BETWEEN 1 AND c.break_end) AS category
    FROM (
        SELECT * FROM merged
        ANTI JOIN in_force USING (categ, cod_budget, rep_period, fund_typ, code)
        UNION ALL BY NAME
        SELECT * FROM in_force WHERE NOT withdrawn
    ) l
    WHERE fund_typ = 'T'
),
released AS (
    SELECT city, rep_period,
           sum(IF(category IN ('Tax revenues', 'Non-tax revenues'), total, 0)) AS core,
           core + sum(IF(category = 'Incoming transfers', total, 0)) AS revenues,
           sum(IF(category IN ('Capital revenues', 'Capex'), 0, total)) AS surplus
    FROM (
        SELECT city, rep_period, category,
               IF(count(fakt_amt) = count(*), sum(fakt_amt::DECIMAL(18, 2)), 0)
                   * IF(categ = 'INC', 1, -1) AS total
        FROM closed
        GROUP BY city, rep_period, categ, category
    )
    GROUP BY city, rep_period
)
SELECT n.city, n.rep_period, revenues::DOUBLE / 1e6 AS income, core::DOUBLE / 1e6 AS core_income,
       surplus::DOUBLE / 1e6 AS op_surplus,
       CASE WHEN p.rep_period IS NULL THEN 'new'
            WHEN revenues = total_revenues AND surplus = current_surplus
             AND core = coalesce(tax_revenues, 0) + coalesce(non_tax_revenues, 0) THEN 'unchanged'
            ELSE 'restated'
       END AS status
FROM released n
LEFT JOIN reports p ON p.city IS NOT DISTINCT FROM n.city AND p.rep_period = n.rep_period
