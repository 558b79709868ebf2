SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS position, segment
FROM actions
