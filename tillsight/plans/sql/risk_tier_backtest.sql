SELECT model, scored_at, ['Low', 'Medium', 'High'][tier] AS risk_tier, count(*) AS customers,
       min(score) AS min_score, avg(score) AS avg_score, max(score) AS max_score,
       sum(is_churned)::BIGINT AS churned, avg(is_churned) AS churn_rate
FROM (
    SELECT *, greatest(1, ceil(3 * (row_number() OVER (run ORDER BY score, customer_id) - 1)
                               / greatest(count(*) OVER run - 1, 1)))::INTEGER AS tier
    FROM outcomes
    WINDOW run AS (PARTITION BY model, scored_at)
)
GROUP BY model, scored_at, tier
