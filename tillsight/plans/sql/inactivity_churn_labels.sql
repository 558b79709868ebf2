SELECT customer_id, recency, recency > 90 AS is_churned
FROM scored
