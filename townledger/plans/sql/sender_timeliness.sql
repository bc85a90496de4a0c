WITH files AS (
    SELECT *, file_id IN (SELECT file_id FROM file_lines WHERE reason IS NULL) AS is_usable
    FROM distinct_files
    WHERE sender IS NOT NULL AND budget_item IN ('INCOMES', 'EXPENSES')
),
months AS (
    SELECT as_of, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS rep_period
    FROM (
        SELECT max(received_at)::DATE AS as_of, min(rep_period) AS earliest,
               greatest(max(rep_period), date_trunc('month', as_of) - INTERVAL 1 MONTH) AS latest
        FROM files
    )
),
sides AS (
    SELECT c.city, m.rep_period, as_of,
           EXISTS (
               FROM total_fund l
               WHERE l.city = c.city AND l.rep_period = m.rep_period AND l.categ = item[:3]
           ) AS is_stored,
           min(received_at) FILTER (is_usable) AS first_at,
           count(*) FILTER (NOT is_usable) AS unusable, lower(item) AS side
    FROM (SELECT city FROM city_codes UNION SELECT sender FROM files) c
    CROSS JOIN months m
    CROSS JOIN (VALUES ('INCOMES'), ('EXPENSES')) items(item)
    LEFT JOIN files f ON sender = c.city AND f.rep_period = m.rep_period AND budget_item = item
    GROUP BY c.city, m.rep_period, as_of, item
)
SELECT city, rep_period,
       CASE count(*) FILTER (NOT is_stored AND first_at IS NULL)
            WHEN 0 THEN 'complete'
            WHEN 2 THEN 'awaiting_both'
            ELSE 'awaiting_' || max(side) FILTER (NOT is_stored AND first_at IS NULL)
       END AS status,
       IF(status = 'complete', max(first_at) FILTER (NOT is_stored), NULL) AS complete_at,
       (complete_at::DATE - last_day(rep_period))::INT AS delay_days,
       IF(status = 'complete', NULL, greatest(as_of - last_day(rep_period), 0))::INT
           AS days_overdue,
       sum(unusable)::BIGINT AS unusable_count
FROM sides
GROUP BY city, rep_period, as_of
