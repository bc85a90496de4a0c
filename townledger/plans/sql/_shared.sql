-- The named subqueries that every statement may use. Money is added as decimals.
WITH ledger AS (
    SELECT 'INC' AS categ, city, rep_period, fund_typ, cod_budget, cod_inco AS code,
           name_inc AS line_name, zat_amt, fakt_amt, done_corr_year_pct,
           fakt_amt::DECIMAL(18, 2) AS amount, amount AS signed,
           to_json((name_inc, zat_amt, plans_amt, done_corr_year_pct)) AS details
    FROM incomes
    UNION ALL
    SELECT 'EXP', city, rep_period, fund_typ, cod_budget, cod_cons_ek,
           cod_cons_ek_name, zat_amt, fakt_amt, done_corr_year_pct,
           fakt_amt::DECIMAL(18, 2) AS amount, -amount,
           to_json((cod_cons_ek_name, zat_amt, plans_amt, fakt_v2mb_amt, faktsik_amt,
                    faktsik_v2mb_amt, faktspp_amt, faktspp_v2mb_amt, faktsid_amt,
                    faktsid_v2mb_amt, done_corr_year_pct))
    FROM expenses
),
classified AS (
    SELECT l.*,
           (SELECT arg_min(name_type, break_end) FROM budget_categories c
            WHERE c.categ = l.categ AND l.code BETWEEN 1 AND c.break_end) AS category,
           (SELECT arg_min(name_type, break_end) FROM budget_categories_l2 c
            WHERE c.categ = l.categ AND l.code BETWEEN 1 AND c.break_end) AS detailed_category
    FROM ledger l
),
total_fund AS (
    SELECT *, coalesce(category NOT IN ('Capital revenues', 'Capex'), true) AS is_current
    FROM classified
    WHERE fund_typ = 'T'
),
totals AS (
    SELECT city, rep_period, categ, category, is_current, count(*) AS row_count,
           CASE WHEN count(signed) = count(*) THEN sum(signed) END AS total
    FROM total_fund
    GROUP BY city, rep_period, categ, category, is_current
),
reports AS (
    SELECT city, rep_period,
           sum(total) FILTER (category = 'Tax revenues') AS tax_revenues,
           sum(total) FILTER (category = 'Non-tax revenues') AS non_tax_revenues,
           sum(total) FILTER (category = 'Capital revenues') AS capital_revenues,
           sum(total) FILTER (category = 'Incoming transfers') AS incoming_transfers,
           sum(total) FILTER (category = 'Staff costs') AS staff_costs,
           sum(total) FILTER (category = 'Purchases of materials') AS purchases_of_materials,
           sum(total) FILTER (category = 'Other opex') AS other_opex,
           sum(total) FILTER (category = 'Utility payments') AS utility_payments,
           sum(total) FILTER (category = 'Capex') AS capex,
           coalesce(sum(total) FILTER (category = 'Interest'), 0) AS interest,
           sum(total) FILTER (category = 'Outgoing transfers') AS outgoing_transfers,
           sum(total) FILTER (category IS NULL) AS unclassified,
           coalesce(sum(total) FILTER (
               category IN ('Tax revenues', 'Non-tax revenues', 'Incoming transfers')
           ), 0) AS total_revenues,
           coalesce(sum(total) FILTER (is_current), 0) AS current_surplus
    FROM totals
    GROUP BY city, rep_period
),
mart AS (
    SELECT city, rep_period, COLUMNS(* EXCLUDE (city, rep_period))::DOUBLE / 1e6 FROM reports
),
-- Each city that reported the selected year's latest month, for every pair of years.
bridged_cities AS (
    SELECT base_year::INT AS base_year, year(now.rep_period)::INT AS selected_year, now.city,
           now.rep_period AS selected_period, past.rep_period AS base_period,
           past.current_surplus AS base_surplus, now.current_surplus
    FROM reports now
    JOIN range(2021, 2024) years(base_year) ON base_year <> year(now.rep_period)
    LEFT JOIN reports past
           ON past.city IS NOT DISTINCT FROM now.city
          AND past.rep_period = make_date(base_year, month(now.rep_period), 1)
    WHERE year(now.rep_period) BETWEEN 2022 AND 2024
      AND now.rep_period IN (SELECT max(rep_period) FROM reports GROUP BY year(rep_period))
),
bar_amounts AS (
    SELECT b.*,
           CASE WHEN bar = 'current' THEN b.current_surplus
                WHEN bar = 'base' THEN base_surplus
                WHEN base_period IS NOT NULL THEN coalesce(now.total, 0) - coalesce(past.total, 0)
           END AS amount
    FROM (
        SELECT *, unnest(range(1, 12))::INT AS pos,
               unnest(['base', 'Tax revenues', 'Non-tax revenues', 'Incoming transfers',
                       'Staff costs', 'Purchases of materials', 'Other opex', 'Utility payments',
                       'Outgoing transfers', 'Interest', 'current']) AS bar
        FROM bridged_cities
    ) b
    LEFT JOIN totals now ON now.city IS NOT DISTINCT FROM b.city
                        AND now.rep_period = selected_period AND now.category = bar
    LEFT JOIN totals past ON past.city IS NOT DISTINCT FROM b.city
                         AND past.rep_period = base_period AND past.category = bar
),
bars AS (
    SELECT base_year, selected_year, city, month(selected_period)::INT AS report_month, pos, bar,
           amount::DOUBLE / 1e6 AS value,
           CASE WHEN bar = 'current' THEN amount
                ELSE sum(amount) OVER (PARTITION BY base_year, selected_year, city ORDER BY pos)
           END::DOUBLE / 1e6 AS accu
    FROM bar_amounts
),
-- The non-capital lines of the two bridged months, for named cities that reported both.
bridged_lines AS (
    SELECT l.*,
           CASE WHEN rep_period = base_period THEN coalesce(signed, 0) ELSE 0 END AS base,
           CASE WHEN rep_period = selected_period THEN coalesce(signed, 0) ELSE 0 END AS selected
    FROM total_fund l
    JOIN bridged_cities b ON l.city = b.city AND l.rep_period IN (base_period, selected_period)
    WHERE base_year = 2021 AND selected_year = 2024 AND base_period IS NOT NULL AND is_current
),
figures AS (
    SELECT city, rep_period, indicator, max(figure) AS figure
    FROM city_indicators
    UNPIVOT INCLUDE NULLS (figure FOR indicator IN (income, core_income, op_surplus))
    GROUP BY city, rep_period, indicator
),
changes AS (
    SELECT now.indicator, now.city, now.rep_period,
           year(now.rep_period)::INT AS selected_year, month(now.rep_period)::INT AS report_month,
           base.figure AS base_value, now.figure AS current_value,
           (now.figure - base.figure) / nullif(base.figure, 0) AS pct_change
    FROM figures now
    LEFT JOIN figures base
           ON base.city IS NOT DISTINCT FROM now.city AND base.indicator = now.indicator
          AND base.rep_period = make_date(2021, month(now.rep_period), 1)
    WHERE now.figure IS NOT NULL AND year(now.rep_period) > 2021
    QUALIFY row_number() OVER (
        PARTITION BY now.indicator, now.city, year(now.rep_period) ORDER BY now.rep_period DESC
    ) = 1
),
ranked AS (
    SELECT *, coalesce(pct_change > 0, false) AS growth,
           row_number() OVER (
               PARTITION BY indicator, selected_year ORDER BY pct_change NULLS LAST, city NULLS LAST
           ) AS rank_pos
    FROM changes
),
financing_lines AS (
    SELECT dataset, city, period_text,
           CASE WHEN regexp_full_match(period_text, '(0[1-9]|1[0-2])\.[0-9]{4}')
                THEN try_strptime(period_text, '%m.%Y')::DATE END AS rep_period,
           fund_typ, cod_budget, code, fakt_amt, zat_amt, fakt_amt::DECIMAL(18, 2) AS amount
    FROM (
        SELECT 'financing_debts' AS dataset, rep_period AS period_text, fund_typ, cod_budget,
               cod_fina AS code, fakt_amt, zat_amt
        FROM financing_debts
        UNION ALL
        SELECT 'credits', rep_period, fund_typ, cod_budget, cod_cred_kk, fakt_amt, zat_amt
        FROM credits
    )
    LEFT JOIN city_codes ON value = cod_budget
),
distinct_files AS (SELECT DISTINCT * FROM report_files),
file_texts AS (
    SELECT file_id, budget_item, received_at,
           generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line_text
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS texts
        FROM distinct_files
    )
),
file_fields AS (
    SELECT file_id, budget_item, line_no, place, width,
           nullif(nullif(
               CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END,
           ''), 'NA') AS field
    FROM (
        SELECT *, len(raws) AS width, generate_subscripts(raws, 1) AS place, unnest(raws) AS raw
        FROM (
            SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raws
            FROM file_texts
            WHERE regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
        )
    )
),
file_values AS (
    SELECT f.file_id, f.line_no, h.variable, h.col_type, f.field
    FROM file_fields f
    JOIN (
        SELECT h.file_id, h.place, h.width, v.variable, v.col_type
        FROM file_fields h
        LEFT JOIN variable_types v ON v.budget_item = h.budget_item AND v.variable = h.field
        WHERE line_no = 1
        QUALIFY row_number() OVER (PARTITION BY file_id, field ORDER BY place) = 1
    ) h USING (file_id, place, width)
),
file_lines AS (
    SELECT t.*, v.* EXCLUDE (file_id, line_no, period_text, has_bad_number),
           try_strptime(period_text, '%m.%Y')::DATE AS rep_period,
           CASE WHEN v.line_no IS NULL THEN 'shape'
                WHEN NOT regexp_full_match(coalesce(period_text, ''), '(0[1-9]|1[0-2])\.[0-9]{4}')
                THEN 'period'
                WHEN cod_budget IS NULL THEN 'budget'
                WHEN has_bad_number THEN 'number'
           END AS reason
    FROM file_texts t
    LEFT JOIN (
        SELECT file_id, line_no,
               max(field) FILTER (variable = 'REP_PERIOD') AS period_text,
               max(field) FILTER (variable = 'FUND_TYP') AS fund_typ,
               max(field) FILTER (variable = 'COD_BUDGET') AS cod_budget,
               try_cast(max(field) FILTER (col_type = 'i') AS BIGINT) AS code,
               try_cast(max(field) FILTER (variable = 'ZAT_AMT') AS DOUBLE) AS zat_amt,
               try_cast(max(field) FILTER (variable = 'FAKT_AMT') AS DOUBLE) AS fakt_amt,
               bool_or(CASE col_type
                   WHEN 'i' THEN NOT regexp_full_match(field, '-?[0-9]{1,18}')
                   WHEN 'd' THEN NOT regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
               END) AS has_bad_number
        FROM file_values
        GROUP BY file_id, line_no
    ) v ON v.file_id = t.file_id AND v.line_no = t.line_no
    WHERE t.line_no > 1 AND line_text <> ''
),
distinct_revisions AS (SELECT DISTINCT * FROM income_revisions),
winning_revisions AS (
    SELECT *, count(*) OVER line AS revision_count
    FROM distinct_revisions
    WINDOW line AS (PARTITION BY cod_budget, rep_period, fund_typ, cod_inco)
    QUALIFY row_number() OVER (line ORDER BY received_at DESC, revision_id DESC) = 1
),
corrected_incomes AS (
    SELECT * FROM incomes
    ANTI JOIN winning_revisions USING (cod_budget, rep_period, fund_typ, cod_inco)
    UNION ALL BY NAME
    SELECT * FROM winning_revisions WHERE NOT withdrawn
),
first_exports AS (
    SELECT sender, rep_period, budget_item, file_id, received_at
    FROM distinct_files
    WHERE sender IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sender, rep_period, budget_item ORDER BY received_at, file_id
    ) = 1
),
export_pairs AS (
    SELECT sender, rep_period, i.file_id AS income_file_id, e.file_id AS expense_file_id,
           CASE WHEN i.received_at > e.received_at THEN i.received_at
                WHEN i.received_at <= e.received_at THEN e.received_at
           END AS complete_at
    FROM (FROM first_exports WHERE budget_item = 'INCOMES') i
    FULL JOIN (FROM first_exports WHERE budget_item = 'EXPENSES') e USING (sender, rep_period)
)
