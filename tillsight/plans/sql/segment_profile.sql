SELECT segment, count(*) AS customers,
       round_even(sum(recency) * 10 / count(*), 0) / 10 AS avg_recency,
       round_even(sum(frequency) * 10 / count(*), 0) / 10 AS avg_frequency,
       round_even((sum(monetary) * 10)::DOUBLE / count(*), 0) / 10 AS avg_monetary,
       row_number() OVER (ORDER BY count(*) DESC, segment)::INTEGER AS size_rank
FROM scored
GROUP BY segment
