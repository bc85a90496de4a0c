WITH prices AS (
    SELECT rep_period, avg(price_level) OVER so_far AS price
    FROM price_index
    WHERE price_level > 0
    WINDOW so_far AS (PARTITION BY year(rep_period) ORDER BY rep_period)
    QUALIFY count(*) OVER so_far = month(rep_period)
),
deflated AS (
    SELECT city, report_month, base_value, current_value, pct_change AS nominal_change,
           now.price / past.price AS price_ratio, current_value / price_ratio AS real_value,
           (real_value - base_value) / nullif(base_value, 0) AS real_change
    FROM changes c
    LEFT JOIN prices now ON now.rep_period = c.rep_period
    LEFT JOIN prices past ON past.rep_period = make_date(2021, report_month, 1)
    WHERE indicator = 'income' AND selected_year = 2024
)
SELECT *, coalesce(real_change > 0, false) AS growth,
       row_number() OVER (ORDER BY round(real_change, 9) NULLS LAST, city NULLS LAST) AS rank_pos
FROM deflated
