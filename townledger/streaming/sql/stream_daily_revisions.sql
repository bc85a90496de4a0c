SELECT city, received_at::DATE AS received_day, count(*) AS revision_count,
       count(*) FILTER (withdrawn) AS withdrawn_count,
       count(*) FILTER (year(rep_period) < year(received_at)) AS closed_year_count,
       min(rep_period) AS oldest_period
FROM distinct_revisions
GROUP BY ALL
