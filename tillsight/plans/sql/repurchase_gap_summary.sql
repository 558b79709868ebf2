SELECT coalesce(segment, 'ALL') AS segment, count(*) AS n_gaps, avg(gap_days) AS mean_days,
       quantile_cont(gap_days, 0.5) AS p50, quantile_cont(gap_days, 0.75) AS p75,
       quantile_cont(gap_days, 0.9) AS p90
FROM gaps JOIN scored USING (customer_id)
GROUP BY ROLLUP (scored.segment)
