WITH starts AS (
    SELECT customer_id, month_end AS valid_from, segment
    FROM population_scores
    WHERE population = 'month'
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_id ORDER BY month_end)
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       segment, valid_to IS NULL AS is_current
FROM starts
