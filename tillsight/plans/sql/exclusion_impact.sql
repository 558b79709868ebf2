WITH reached AS (
    SELECT rule, customer_id, worth,
           CASE rule WHEN 'wholesale' THEN cohort = 'wholesale'
                     WHEN 'negative_spend' THEN net_spend < 0
                     WHEN 'price' THEN goes_at IN (3, 4)
                     ELSE goes_at = step END AS hit
    FROM (VALUES (1, 'anonymous'), (2, 'duplicate'), (3, 'price'), (5, 'non_product'),
                 (6, 'wholesale'), (6, 'negative_spend')) AS rules(step, rule)
    LEFT JOIN audited ON goes_at >= step
    LEFT JOIN totals USING (customer_id)
)
SELECT rule, count(*) FILTER (hit) AS lines_hit,
       count(DISTINCT customer_id) FILTER (hit) AS customers_hit,
       coalesce(sum(worth) FILTER (hit), 0)::DOUBLE AS revenue_hit,
       customers_hit / nullif(count(DISTINCT customer_id), 0) AS customer_share,
       revenue_hit / nullif(sum(worth), 0) AS revenue_share
FROM reached
GROUP BY rule
