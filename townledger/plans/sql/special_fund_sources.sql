SELECT city, rep_period, money_source, sum(plain)::DOUBLE / 1e6 AS amount,
       sum(coalesce(with_banks, plain))::DOUBLE / 1e6 AS amount_with_banks,
       sum(plain)::DOUBLE / nullif(sum(sum(plain)) OVER (PARTITION BY city, rep_period), 0)::DOUBLE
           AS share
FROM (
    SELECT city, rep_period, unnest(['other_funds', 'service_fees', 'other_own']) AS money_source,
           coalesce(unnest([faktsik_amt, faktspp_amt, faktsid_amt]), 0)::DECIMAL(18, 2) AS plain,
           unnest([faktsik_v2mb_amt, faktspp_v2mb_amt, faktsid_v2mb_amt])::DECIMAL(18, 2)
               AS with_banks
    FROM expenses
    WHERE fund_typ = 'S'
)
GROUP BY city, rep_period, money_source
