SELECT city, rep_period, tax_revenues, non_tax_revenues, incoming_transfers, total_revenues
FROM mart
