SELECT city, report_month, base_value, current_value, pct_change, growth, rank_pos
FROM ranked
WHERE indicator = 'income' AND selected_year = 2024
