-- The rank-sum form, with equal scores sharing the mean of their ranks.
SELECT model, scored_at, count(*) FILTER (is_churned = 1) AS churned,
       count(*) FILTER (is_churned = 0) AS retained,
       (sum(mid_rank * is_churned) - churned * (churned + 1) / 2) / nullif(churned * retained, 0)
           AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model, scored_at ORDER BY score)
              + (count(*) OVER (PARTITION BY model, scored_at, score) - 1) / 2 AS mid_rank
    FROM outcomes
)
GROUP BY model, scored_at
