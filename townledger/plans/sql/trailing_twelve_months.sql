SELECT now.city, now.rep_period,
       CASE WHEN month(now.rep_period) = 12 THEN now.total_revenues
            ELSE now.total_revenues + year_end.total_revenues - past.total_revenues
       END::DOUBLE / 1e6 AS ttm_revenues,
       CASE WHEN month(now.rep_period) = 12 THEN now.current_surplus
            ELSE now.current_surplus + year_end.current_surplus - past.current_surplus
       END::DOUBLE / 1e6 AS ttm_surplus
FROM reports now
LEFT JOIN reports year_end ON year_end.city IS NOT DISTINCT FROM now.city
                          AND year_end.rep_period = make_date(year(now.rep_period) - 1, 12, 1)
LEFT JOIN reports past ON past.city IS NOT DISTINCT FROM now.city
                      AND past.rep_period = now.rep_period - INTERVAL 1 YEAR
