SELECT *, customers - churned AS retained, churned / nullif(customers, 0) AS churn_rate
FROM (
    SELECT 'inactivity' AS labelling, count(*) AS customers,
           count(*) FILTER (recency > 90) AS churned
    FROM scored
    UNION ALL
    SELECT 'holdout', count(*), count(*) FILTER (is_churned = 1) FROM training
)
