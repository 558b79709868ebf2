SELECT segment,
       row_number() OVER (PARTITION BY segment ORDER BY historical_clv DESC, customer_id)::INTEGER
           AS call_rank,
       customer_id, historical_clv::DOUBLE AS historical_clv, churn_probability,
       historical_clv::DOUBLE * churn_probability AS value_at_risk, recommended_action
FROM actions
WHERE risk_tier = 'High'
QUALIFY call_rank <= 50
