WITH measured AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM training)
    ON COLUMNS(*) INTO NAME feature VALUE value
)
SELECT feature, count(value) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM unnest(['recency', 'frequency', 'monetary', 'tenure_days', 'n_unique_products',
             'avg_order_value', 'return_rate', 'is_churned']) AS names(feature)
LEFT JOIN measured USING (feature)
GROUP BY feature
