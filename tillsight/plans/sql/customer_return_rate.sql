SELECT customer_id, n_invoices, n_cancelled, return_rate
FROM totals
