WITH sized AS (
    SELECT *, round(abs(value) * 1e8)::HUGEINT AS cents,
           round(cents, (2 - length(cents::VARCHAR))::INT)::VARCHAR AS digits,
           -- A cent is 10 nano of a million, and every three more digits reach the next prefix.
           IF(cents = 0, 9, length(digits)) AS width
    FROM bars
    WHERE base_year = 2021 AND selected_year = 2024
)
SELECT city, pos,
       coalesce(IF(pos < 11, lag(accu) OVER (PARTITION BY city ORDER BY pos), 0), 0) AS prior, accu,
       CASE WHEN pos IN (1, 11) THEN 'Total' WHEN value >= 0 THEN 'Increase' ELSE 'Decrease' END
           AS direction,
       CASE bar WHEN 'base' THEN 'Current surplus ' || chr(10) || report_month || 'm 2021'
                WHEN 'current' THEN 'Current surplus ' || chr(10) || report_month || 'm 2024'
                ELSE bar
       END AS label,
       label || replace(
           chr(10) || 'Profit: ' || format('{:,}', round(value)::BIGINT)
           || chr(10) || 'Running Total: ' || format('{:,}', round(accu)::BIGINT),
           '-', chr(8722)
       ) AS tooltip,
       IF(value < 0, chr(8722), '') || digits[1] || IF(width % 3 = 0, '.', '')
       || (digits || '0')[2] || IF(width % 3 = 2, '0', '')
       || ['n', 'µ', 'm', '', 'k', 'M', 'G'][width // 3 + 1] AS figure,
       CASE WHEN value >= 0 THEN 'above' WHEN value < 0 THEN 'below' END AS label_side
FROM sized
