SELECT step, rule, count(*) FILTER (goes_at = step) AS rows_dropped,
       count(*) FILTER (goes_at > step) AS rows_left,
       count(DISTINCT customer_id) FILTER (goes_at > step) AS customers_left,
       count(DISTINCT invoice) FILTER (goes_at > step) AS invoices_left
FROM (VALUES (0, 'raw'), (1, 'anonymous'), (2, 'duplicate'), (3, 'null_price'),
             (4, 'nonpositive_price'), (5, 'non_product')) AS steps(step, rule)
LEFT JOIN audited ON goes_at >= step
GROUP BY step, rule
