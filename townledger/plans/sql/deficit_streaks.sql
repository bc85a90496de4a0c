WITH deficits AS (FROM reports WHERE city IS NOT NULL AND current_surplus < 0),
beginnings AS (
    SELECT city, rep_period AS first_period
    FROM deficits d
    ANTI JOIN deficits p ON p.city = d.city AND p.rep_period = d.rep_period - INTERVAL 1 MONTH
),
latest AS (SELECT city, max(rep_period) AS latest_period FROM reports GROUP BY city)
SELECT d.city, first_period, max(rep_period) AS last_period, count(*)::INT AS month_count,
       min(current_surplus)::DOUBLE / 1e6 AS worst_surplus,
       max(rep_period) = max(latest_period) AS is_open
FROM deficits d
ASOF JOIN beginnings b ON b.city = d.city AND first_period <= rep_period
JOIN latest ON latest.city = d.city
GROUP BY d.city, first_period
