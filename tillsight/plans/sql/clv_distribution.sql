WITH measured AS (
    SELECT 'historical_clv' AS measure, monetary::DOUBLE AS value FROM scored
    UNION ALL SELECT 'projected_annual_value', projected_annual_value FROM scored
)
SELECT measure, count(value) AS n,
       count(value) / (SELECT nullif(count(*), 0) FROM scored) AS coverage,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99, max(value) AS max_value
FROM unnest(['historical_clv', 'projected_annual_value']) AS measures(measure)
LEFT JOIN measured USING (measure)
GROUP BY measure
