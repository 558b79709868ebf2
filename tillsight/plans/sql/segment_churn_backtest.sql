SELECT segment, count(*) AS customers, count(*) FILTER (spend IS NULL) AS churned,
       churned / customers AS churn_rate, coalesce(sum(spend), 0)::DOUBLE AS outcome_revenue
FROM scored_history LEFT JOIN later_spend USING (customer_id)
GROUP BY segment
