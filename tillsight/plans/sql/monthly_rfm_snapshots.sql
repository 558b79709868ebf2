SELECT month_end, customer_id, recency, frequency, monetary::DOUBLE AS monetary,
       r_score, f_score, m_score, fm_score, segment
FROM population_scores
WHERE population = 'month'
