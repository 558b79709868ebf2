SELECT DISTINCT model, scored_at, score AS threshold, count(*) OVER at_or_above AS flagged,
       sum(is_churned) OVER at_or_above::BIGINT AS caught, caught / flagged AS churn_precision,
       coalesce(caught / nullif(sum(is_churned) OVER (PARTITION BY model, scored_at), 0), 0)
           AS churn_recall
FROM outcomes
WINDOW at_or_above AS (PARTITION BY model, scored_at ORDER BY score DESC)
