SELECT customer_id, cohort, last_ts, recency, n_invoices AS frequency, net_spend::DOUBLE AS monetary
FROM totals LEFT JOIN scored USING (customer_id)
