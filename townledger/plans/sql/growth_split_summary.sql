SELECT indicator, growth, count(*) AS city_count,
       min(pct_change) AS min_change, max(pct_change) AS max_change,
       'Change in '
       || CASE indicator WHEN 'income' THEN 'Revenues'
                         WHEN 'core_income' THEN 'Core revenues (without transfers)'
                         ELSE 'Operating surplus'
          END
       || ', ' || max(max(report_month)) OVER (PARTITION BY indicator)
       || 'm 2024 vs 2021 YoY' AS caption
FROM ranked
WHERE selected_year = 2024
GROUP BY indicator, growth
