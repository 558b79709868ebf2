SELECT gap_days, count(*) AS n_gaps, count(DISTINCT customer_id) AS n_customers,
       sum(count(*)) OVER (ORDER BY gap_days) / sum(count(*)) OVER () AS cumulative_share
FROM gaps
GROUP BY gap_days
