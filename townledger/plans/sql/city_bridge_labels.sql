SELECT pos,
       CASE bar WHEN 'base' THEN 'Current surplus ' || chr(10) || report_month || 'm 2021'
                WHEN 'current' THEN 'Current surplus ' || chr(10) || report_month || 'm 2024'
                ELSE bar
       END AS label,
       value, accu,
       label || replace(
           chr(10) || 'Profit: ' || format('{:,}', round(value)::BIGINT)
           || chr(10) || 'Running Total: ' || format('{:,}', round(accu)::BIGINT),
           '-', chr(8722)
       ) AS tooltip,
       CASE WHEN value >= 0 THEN 'above' WHEN value < 0 THEN 'below' END AS label_side
FROM bars
WHERE base_year = 2021 AND selected_year = 2024 AND city = 'Velmarosk'
