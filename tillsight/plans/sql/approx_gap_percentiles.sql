SELECT last_day(ordered_at) AS month_end, count(*) AS n_gaps, quantile_cont(gap_days, 0.5) AS p50,
       quantile_cont(gap_days, 0.75) AS p75, quantile_cont(gap_days, 0.9) AS p90
FROM gaps
GROUP BY month_end
