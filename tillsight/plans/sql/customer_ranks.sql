SELECT customer_id, frequency, monetary::DOUBLE AS monetary, frequency_rank, monetary_rank,
       ['Low', 'Medium', 'High'][greatest(1, ceil(3 * (monetary_rank - 1) / steps))::INTEGER]
           AS value_tier
FROM scored
