SELECT * EXCLUDE (part), part::DOUBLE / 1e6 AS amount,
       part::DOUBLE / nullif(sum(part) OVER (PARTITION BY rep_period, categ, category), 0)::DOUBLE
           AS share
FROM (
    SELECT rep_period, categ, category, detailed_category, count(DISTINCT code) AS code_count,
           coalesce(sum(amount), 0) AS part
    FROM total_fund
    GROUP BY ALL
)
