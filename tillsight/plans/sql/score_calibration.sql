SELECT model, scored_at, least(floor(score * 10), 9) / 10 AS score_from, count(*) AS customers,
       avg(score) AS avg_score, avg(is_churned) AS churn_rate,
       avg((score - is_churned) ** 2) AS brier_score
FROM outcomes
GROUP BY ALL
