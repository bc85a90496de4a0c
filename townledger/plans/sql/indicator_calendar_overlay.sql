SELECT city, unnest(['Total revenues', 'Current surplus']) AS indicator, rep_period,
       year(rep_period)::INT AS report_year, make_date(2021, month(rep_period), 1) AS aligned_date,
       unnest([total_revenues, current_surplus]) AS value,
       lead(rep_period) OVER (PARTITION BY city, year(rep_period) ORDER BY rep_period) IS NULL
           AS is_last
FROM mart
