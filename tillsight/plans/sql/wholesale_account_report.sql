SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
       r_score, f_score, m_score, fm_score, segment, active_span_days,
       monetary::DOUBLE AS historical_clv, has_sufficient_history, projected_annual_value,
       units_per_invoice, return_rate,
       monetary::DOUBLE / nullif(sum(monetary) OVER (), 0) AS revenue_share
FROM population_scores JOIN totals USING (customer_id)
WHERE population = 'wholesale'
