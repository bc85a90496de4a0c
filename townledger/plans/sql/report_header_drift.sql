WITH found AS (
    SELECT DISTINCT file_id, budget_item,
           unnest(string_split(replace(rtrim(line_text, chr(13)), '"', ''), ',')) AS variable,
           true AS is_found
    FROM file_texts
    WHERE line_no = 1
),
expected AS (
    SELECT file_id, budget_item, variable, true AS is_expected
    FROM distinct_files
    JOIN variable_types USING (budget_item)
)
SELECT file_id, budget_item,
       coalesce(list(variable ORDER BY variable) FILTER (is_expected), []) AS missing_columns,
       coalesce(list(variable ORDER BY variable) FILTER (is_found), []) AS unknown_columns
FROM found
FULL JOIN expected USING (file_id, budget_item, variable)
WHERE variable <> '' AND (is_found IS NULL OR is_expected IS NULL)
GROUP BY ALL
