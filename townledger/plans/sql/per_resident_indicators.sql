WITH figures AS (
    SELECT r.city, r.rep_period, count_year, residents,
           (total_revenues * 100)::BIGINT / (residents * 100) AS revenues_per_resident,
           (
               SELECT (coalesce(-sum(total), 0) * 100)::BIGINT
               FROM totals t
               WHERE t.city IS NOT DISTINCT FROM r.city AND t.rep_period = r.rep_period
                 AND categ = 'EXP'
           ) / (residents * 100) AS spending_per_resident,
           (current_surplus * 100)::BIGINT / (residents * 100) AS surplus_per_resident
    FROM reports r
    LEFT JOIN city_residents c
           ON c.city = r.city AND residents > 0 AND count_year <= year(rep_period)
    QUALIFY row_number() OVER (
        PARTITION BY r.city, rep_period ORDER BY count_year DESC, residents DESC
    ) = 1
)
SELECT *,
       rank() OVER (PARTITION BY rep_period ORDER BY revenues_per_resident DESC) AS revenues_rank,
       rank() OVER (PARTITION BY rep_period ORDER BY spending_per_resident DESC) AS spending_rank,
       rank() OVER (PARTITION BY rep_period ORDER BY surplus_per_resident DESC) AS surplus_rank
FROM figures
WHERE residents IS NOT NULL
UNION ALL BY NAME
SELECT * FROM figures WHERE residents IS NULL
