WITH counts AS (
    SELECT 'incomes' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM incomes
    UNION ALL BY NAME
    SELECT 'expenses' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM expenses
    UNION ALL BY NAME
    SELECT 'financing_debts' AS dataset, count(*) AS row_count, count(COLUMNS(*))
    FROM financing_debts
    UNION ALL BY NAME
    SELECT 'credits' AS dataset, count(*) AS row_count, count(COLUMNS(*)) FROM credits
)
SELECT budget_item, variable, nullif(classification_type, 'NA') AS classification_type,
       CASE col_type WHEN 'c' THEN 'string' WHEN 'f' THEN 'string'
                     WHEN 'i' THEN 'bigint' WHEN 'd' THEN 'double'
       END AS declared_type,
       row_count, row_count - filled AS null_count
FROM variable_types
LEFT JOIN (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, row_count)) INTO NAME column_name VALUE filled
) ON dataset = lower(budget_item) AND column_name = lower(variable)
