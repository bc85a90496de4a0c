SELECT city, indicator, indicator || ' dynamics in ' || city AS title,
       strftime(rep_period, '%Y') AS label, make_date(2021, month(rep_period), 1) AS aligned_date,
       value
FROM (
    SELECT city, max(rep_period) AS rep_period,
           arg_max(total_revenues, rep_period) AS "Total revenues",
           arg_max(current_surplus, rep_period) AS "Current surplus"
    FROM mart
    WHERE city IS NOT NULL
    GROUP BY city, year(mart.rep_period)
)
UNPIVOT (value FOR indicator IN ("Total revenues", "Current surplus"))
