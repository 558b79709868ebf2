WITH
outlet AS (FROM source_totals WHERE source = 'exports'),
shoppers AS (FROM outlet WHERE cohort = 'retail'),
history AS (
    FROM source_lines SEMI JOIN shoppers USING (customer_id)
    WHERE source = 'exports' AND invoice_ts <= (SELECT max(last_ts) - INTERVAL 90 DAY FROM shoppers)
)
SELECT 'retail_lines' AS artifact, coalesce(sum(n_lines), 0)::BIGINT AS n_rows,
       count(*) AS n_customers, coalesce(sum(net_spend), 0)::DOUBLE AS revenue
FROM shoppers
UNION ALL
SELECT 'wholesale_lines', coalesce(sum(n_lines), 0)::BIGINT, count(*), coalesce(sum(net_spend), 0)
FROM outlet
WHERE cohort = 'wholesale'
UNION ALL
SELECT 'customer_return_rate', count(*), count(*), NULL FROM outlet
UNION ALL
SELECT unnest(['rfm_segments', 'kmeans_clusters', 'customer_clv', 'segment_risk_value']),
       count(*), count(*), sum(net_spend)
FROM shoppers
UNION ALL
SELECT 'inactivity_churn_labels', count(*), count(*), NULL FROM shoppers
UNION ALL
SELECT 'churn_training_dataset', count(DISTINCT customer_id), count(DISTINCT customer_id),
       coalesce(sum(line_total), 0)
FROM history
UNION ALL
SELECT 'monthly_revenue', date_diff('month', min(first_ts), max(last_ts)) + 1, NULL, sum(net_spend)
FROM shoppers
UNION ALL
SELECT 'kpi_summary', 1, NULL, sum(net_spend) FROM shoppers
