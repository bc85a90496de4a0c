SELECT city, rep_period, categ, detailed_category AS category,
       CASE WHEN count(signed) = count(*) THEN sum(signed)::DOUBLE / 1e6 END AS value,
       count(*) AS row_count
FROM total_fund
GROUP BY city, rep_period, categ, detailed_category
