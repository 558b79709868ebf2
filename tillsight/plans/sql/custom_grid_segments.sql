WITH asked AS (
    SELECT unnest((SELECT list(DISTINCT grid) FROM segment_grids)) AS grid,
           customer_id, r_score, fm_score
    FROM scored
)
SELECT asked.*, coalesce(segment, 'Unclassified') AS segment
FROM asked LEFT JOIN segment_grids USING (grid, r_score, fm_score)
