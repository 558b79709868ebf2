SELECT cohort, count(customer_id) AS n_customers,
       count(customer_id) / (SELECT nullif(count(*), 0) FROM totals) AS customer_share,
       count(*) FILTER (net_spend < 0) AS negative_spend_customers,
       coalesce(sum(n_lines), 0)::BIGINT AS n_lines, coalesce(sum(net_spend), 0)::DOUBLE AS revenue
FROM unnest(['retail', 'wholesale', 'excluded']) AS cohorts(cohort) LEFT JOIN totals USING (cohort)
GROUP BY cohort
