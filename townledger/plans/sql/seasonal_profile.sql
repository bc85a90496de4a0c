SELECT categ, category, month(now.rep_period)::INT AS report_month, count(*) AS share_count,
       median(now.total::DOUBLE / year_end.total::DOUBLE) AS median_share
FROM totals now
JOIN totals year_end USING (city, categ, category)
WHERE year_end.rep_period = make_date(year(now.rep_period), 12, 1)
  AND year_end.total <> 0 AND now.total IS NOT NULL
GROUP BY ALL
