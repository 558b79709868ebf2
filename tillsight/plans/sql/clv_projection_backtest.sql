SELECT customer_id, active_span_days, monetary::DOUBLE / active_span_days * 90 AS projected_value,
       coalesce(spend, 0)::DOUBLE AS actual_value,
       monetary * 90 > coalesce(spend, 0) * active_span_days AS over_projected
FROM scored_history LEFT JOIN later_spend USING (customer_id)
WHERE has_sufficient_history
