SELECT city, report_month, pct_change,
       CASE WHEN pct_change >= 0 THEN '+' ELSE chr(8722) END
       || round(abs(pct_change)::VARCHAR::DECIMAL(34, 20) * 100, 1) || '%' AS label,
       CASE WHEN growth THEN 'start' ELSE 'end' END AS text_anchor
FROM ranked
WHERE indicator = 'op_surplus' AND selected_year = 2023
