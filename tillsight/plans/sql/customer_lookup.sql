SELECT customer_id, segment,
       format('£{:,}', round_even(historical_clv::DOUBLE, 0)::BIGINT) AS clv_display,
       round_even(churn_probability * 100, 0)::BIGINT || '%' AS probability_display,
       risk_tier, value_tier, recency, recommended_action
FROM actions
WHERE customer_id = (SELECT min(customer_id) FROM actions)
