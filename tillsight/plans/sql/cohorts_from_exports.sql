SELECT customer_id, cohort, if(cohort = 'excluded', 0, n_lines) AS stored_lines,
       if(cohort = 'excluded', 0, net_spend)::DOUBLE AS stored_revenue, return_rate
FROM source_totals
WHERE source = 'exports'
