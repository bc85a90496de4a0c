SELECT city, rep_period, indicator, figure AS prepared_value, ledger_value,
       figure - ledger_value AS difference,
       CASE WHEN figure IS NULL THEN 'not_prepared'
            WHEN ledger_value IS NULL THEN 'not_in_ledgers'
            ELSE 'different'
       END AS kind
FROM (FROM figures WHERE figure IS NOT NULL)
FULL JOIN (
    SELECT city, rep_period, unnest(['income', 'core_income', 'op_surplus']) AS indicator,
           unnest([
               total_revenues, total_revenues - coalesce(incoming_transfers, 0), current_surplus
           ])::DOUBLE / 1e6 AS ledger_value
    FROM reports
) USING (city, rep_period, indicator)
WHERE city IS NOT NULL
  AND (abs(difference) <= 0.01 * greatest(abs(figure), abs(ledger_value))) IS NOT TRUE
