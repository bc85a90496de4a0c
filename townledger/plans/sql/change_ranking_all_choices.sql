SELECT now.indicator, now.selected_year, now.city, now.report_month, now.pct_change, now.rank_pos,
       now.rank_pos - past.rank_pos AS rank_change
FROM ranked now
LEFT JOIN ranked past
       ON past.indicator = now.indicator AND past.city IS NOT DISTINCT FROM now.city
      AND past.selected_year = now.selected_year - 1
WHERE now.selected_year <= 2024
