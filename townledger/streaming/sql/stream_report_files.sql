SELECT file_id, f.budget_item,
       count(line_no) - count(reason) AS loaded_count, count(reason) AS rejected_count,
       coalesce(sum(try_cast(fakt_amt AS DECIMAL(28, 2))) FILTER (
           reason IS NULL AND fund_typ = 'T'
       ), 0)::DOUBLE AS total_amt,
       CASE WHEN count(line_no) = 0 THEN 'empty'
            WHEN rejected_count = 0 THEN 'clean'
            WHEN loaded_count = 0 THEN 'rejected'
            ELSE 'partial'
       END AS status
FROM distinct_files f
LEFT JOIN file_lines USING (file_id)
GROUP BY file_id, f.budget_item
