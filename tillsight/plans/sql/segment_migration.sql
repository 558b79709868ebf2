SELECT coalesce(earlier.segment, 'Not Yet Seen') AS from_segment, scored.segment AS to_segment,
       count(*) AS customers, sum(scored.monetary)::DOUBLE AS monetary,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.segment) AS share_of_from
FROM scored LEFT JOIN scored_history AS earlier USING (customer_id)
GROUP BY earlier.segment, scored.segment
