SELECT row_number() OVER (
           ORDER BY city NULLS LAST, rep_period, income NULLS LAST, core_income NULLS LAST,
                    op_surplus NULLS LAST
       )::INT AS row_pos,
       city, rep_period, income, core_income, op_surplus
FROM city_indicators
QUALIFY row_pos <= 25
