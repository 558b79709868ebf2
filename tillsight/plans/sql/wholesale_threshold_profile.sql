SELECT count(units_per_invoice) AS n_customers, quantile_cont(units_per_invoice, 0.5) AS p50,
       quantile_cont(units_per_invoice, 0.99) AS p99, max(units_per_invoice) AS max_value,
       count(*) FILTER (units_per_invoice > 1000) AS above_threshold,
       above_threshold / nullif(n_customers, 0) AS share_above
FROM totals
