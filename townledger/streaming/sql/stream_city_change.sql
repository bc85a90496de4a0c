SELECT city, rep_period, base_value, current_value, pct_change
FROM changes
WHERE indicator = 'core_income'
QUALIFY rep_period = max(rep_period) OVER (PARTITION BY city)
