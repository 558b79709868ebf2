SELECT customer_id, n_invoices, net_quantity, net_spend::DOUBLE AS net_spend, units_per_invoice,
       cohort = 'wholesale' AS is_wholesale, net_spend < 0 AS is_negative_spend,
       cohort = 'retail' AS is_retail
FROM totals
