WITH rates AS (
    SELECT city, rep_period, figure / month(rep_period) AS monthly_rate
    FROM figures
    WHERE indicator = 'income' AND figure IS NOT NULL
),
usual AS (
    SELECT city, median(monthly_rate) AS usual_rate, mad(monthly_rate) AS spread
    FROM rates
    GROUP BY city
)
SELECT city, rep_period, monthly_rate, usual_rate,
       0.6745 * (monthly_rate - usual_rate) / spread AS score
FROM rates JOIN (FROM usual WHERE spread >= 1e-9) USING (city)
WHERE abs(score) > 3.5
