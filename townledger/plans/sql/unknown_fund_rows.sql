SELECT city, rep_period, categ, fund_typ,
       CASE WHEN trim(fund_typ, ' ') IN ('T', 't', chr(1058), chr(1090)) THEN 'T'
            WHEN trim(fund_typ, ' ') IN ('C', 'c', chr(1057), chr(1089)) THEN 'C'
            WHEN trim(fund_typ, ' ') IN ('S', 's') THEN 'S'
       END AS likely_fund,
       count(*) AS row_count, coalesce(sum(amount), 0)::DOUBLE / 1e6 AS amount
FROM ledger
WHERE coalesce(fund_typ, '') NOT IN ('C', 'S', 'T')
GROUP BY city, rep_period, categ, fund_typ
