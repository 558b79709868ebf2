SELECT last_day(invoice_ts) AS month_end, coalesce(cohort, 'none') AS cohort, count(*) AS n_lines,
       coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM added LEFT JOIN totals USING (customer_id)
GROUP BY ALL
