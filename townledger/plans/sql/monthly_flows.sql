SELECT now.city, now.rep_period, now.categ, now.category, now.total::DOUBLE / 1e6 AS ytd_value,
       CASE WHEN month(now.rep_period) = 1 THEN now.total
            ELSE now.total - past.total
       END::DOUBLE / 1e6 AS month_flow
FROM totals now
LEFT JOIN totals past
       ON past.city IS NOT DISTINCT FROM now.city AND past.categ = now.categ
      AND past.category IS NOT DISTINCT FROM now.category
      AND past.rep_period = now.rep_period - INTERVAL 1 MONTH
