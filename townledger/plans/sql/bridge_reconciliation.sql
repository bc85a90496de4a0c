SELECT city, past::DOUBLE / 1e6 AS base_surplus, now::DOUBLE / 1e6 AS current_surplus,
       steps::DOUBLE / 1e6 AS explained, (now - past - steps)::DOUBLE / 1e6 AS residual,
       past + steps = now AS closes
FROM (
    SELECT city, base_surplus AS past, current_surplus AS now, sum(amount) AS steps
    FROM bar_amounts
    WHERE base_year = 2021 AND selected_year = 2024 AND base_period IS NOT NULL
      AND pos BETWEEN 2 AND 10
    GROUP BY ALL
)
