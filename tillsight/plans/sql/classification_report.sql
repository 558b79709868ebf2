WITH classes AS (
    SELECT model, scored_at, ['Not Churned', 'Churned'][class + 1] AS label,
           coalesce(avg(correct) FILTER (predicted = class), 0) AS precision_value,
           coalesce(avg(correct) FILTER (is_churned = class), 0) AS recall_value,
           coalesce(2 * precision_value * recall_value
                    / nullif(precision_value + recall_value, 0), 0) AS f1_value,
           count(*) FILTER (is_churned = class) AS support, avg(correct) AS accuracy
    FROM (
        SELECT *, unnest([0, 1]) AS class, (predicted = is_churned)::INTEGER AS correct
        FROM outcomes
    )
    GROUP BY model, scored_at, class
)
FROM classes
UNION ALL
SELECT model, scored_at, 'macro avg', avg(precision_value), avg(recall_value), avg(f1_value),
       sum(support)::BIGINT, max(accuracy)
FROM classes
GROUP BY model, scored_at
UNION ALL
SELECT model, scored_at, 'weighted avg', weighted_avg(precision_value, support),
       weighted_avg(recall_value, support), weighted_avg(f1_value, support),
       sum(support)::BIGINT, max(accuracy)
FROM classes
GROUP BY model, scored_at
