WITH known AS (FROM figures WHERE indicator = 'income' AND city IS NOT NULL AND figure IS NOT NULL),
calendar AS (
    SELECT city,
           unnest(generate_series(min(rep_period), max(rep_period), INTERVAL 1 MONTH))::DATE
               AS rep_period
    FROM known
    GROUP BY city, year(rep_period)
)
SELECT c.city, c.rep_period,
       CASE WHEN a.rep_period = c.rep_period THEN a.figure
            ELSE a.figure + (b.figure - a.figure) * (month(c.rep_period) - month(a.rep_period))
                                                  / (month(b.rep_period) - month(a.rep_period))
       END AS income,
       a.rep_period <> c.rep_period AS is_filled
FROM calendar c
ASOF JOIN known a ON a.city = c.city AND a.rep_period <= c.rep_period
ASOF JOIN known b ON b.city = c.city AND b.rep_period >= c.rep_period
