SELECT customer_id, row_number() OVER (ORDER BY customer_id)::INTEGER AS row_no, segment,
       historical_clv::DOUBLE AS historical_clv, churn_probability, risk_tier, value_tier,
       recommended_action
FROM actions
QUALIFY row_no <= 10
