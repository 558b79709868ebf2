SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
       r_score, f_score, m_score, fm_score, segment, active_span_days,
       monetary::DOUBLE AS historical_clv, has_sufficient_history, projected_annual_value
FROM scored
