SELECT city, rep_period, tax_revenues, non_tax_revenues, incoming_transfers, staff_costs,
       purchases_of_materials, other_opex, utility_payments, outgoing_transfers, interest,
       unclassified, current_surplus
FROM mart
