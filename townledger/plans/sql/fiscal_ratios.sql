SELECT city, rep_period,
       current_surplus / revenues AS surplus_margin,
       coalesce(incoming_transfers, 0) / revenues AS transfer_share,
       -coalesce(staff_costs, 0) / revenues AS staff_share,
       -coalesce(capex, 0) / revenues AS capex_share,
       CASE WHEN interest < 0 THEN (current_surplus - interest) / -interest END AS interest_cover
FROM (SELECT *, CASE WHEN total_revenues > 0 THEN total_revenues END AS revenues FROM mart)
