SELECT *,
       CASE WHEN complete_at IS NOT NULL THEN 'complete'
            WHEN income_file_id IS NULL THEN 'awaiting_incomes'
            ELSE 'awaiting_expenses'
       END AS status
FROM export_pairs
