SELECT city, rep_period, total_revenues AS income,
       coalesce(tax_revenues, 0) + coalesce(non_tax_revenues, 0) AS core_income,
       current_surplus AS op_surplus
FROM mart
