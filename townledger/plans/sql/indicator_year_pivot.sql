SELECT city, month(rep_period)::INT AS report_month, indicator,
       max(figure) FILTER (year(rep_period) = 2021) AS y2021,
       max(figure) FILTER (year(rep_period) = 2022) AS y2022,
       max(figure) FILTER (year(rep_period) = 2023) AS y2023,
       max(figure) FILTER (year(rep_period) = 2024) AS y2024
FROM figures
WHERE year(rep_period) BETWEEN 2021 AND 2024
GROUP BY ALL
