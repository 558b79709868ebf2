SELECT risk_tier, tier_order,
       coalesce(max(customers) FILTER (value_tier = 'Low'), 0) AS low_customers,
       coalesce(max(customers) FILTER (value_tier = 'Medium'), 0) AS medium_customers,
       coalesce(max(customers) FILTER (value_tier = 'High'), 0) AS high_customers,
       max(avg_clv) FILTER (value_tier = 'Low') AS low_avg_clv,
       max(avg_clv) FILTER (value_tier = 'Medium') AS medium_avg_clv,
       max(avg_clv) FILTER (value_tier = 'High') AS high_avg_clv,
       low_customers || ' customers (avg CLV £' || low_avg_clv::HUGEINT || '.0)' AS low_label,
       medium_customers || ' customers (avg CLV £' || medium_avg_clv::HUGEINT || '.0)'
           AS medium_label,
       high_customers || ' customers (avg CLV £' || high_avg_clv::HUGEINT || '.0)' AS high_label
FROM (VALUES ('Low', 1), ('Medium', 2), ('High', 3)) AS risks(risk_tier, tier_order)
LEFT JOIN action_cells USING (risk_tier)
GROUP BY risk_tier, tier_order
