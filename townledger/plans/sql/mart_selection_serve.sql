SELECT city, 'line' AS chart, rep_period, month(rep_period)::INT AS pos, 'Total revenues' AS label,
       total_revenues AS value, NULL::DOUBLE AS accu, NULL::DOUBLE AS prior,
       NULL::VARCHAR AS direction,
       rep_period = max(rep_period) OVER (PARTITION BY city, year(rep_period)) AS is_last
FROM mart
UNION ALL
SELECT city, 'bridge', make_date(2024, report_month, 1), pos, bar, value, accu,
       IF(bar = 'current', 0, coalesce(lag(accu) OVER (PARTITION BY city ORDER BY pos), 0)),
       CASE WHEN bar IN ('base', 'current') THEN 'Total'
            WHEN value >= 0 THEN 'Increase'
            ELSE 'Decrease'
       END,
       NULL
FROM bars
WHERE base_year = 2021 AND selected_year = 2024
