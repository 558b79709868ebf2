SELECT count(*) AS raw_rows, count(*) FILTER (customer_id IS NULL) AS anonymous_rows,
       anonymous_rows / nullif(raw_rows, 0) AS row_share,
       coalesce(sum(worth), 0)::DOUBLE AS raw_revenue,
       coalesce(sum(worth) FILTER (customer_id IS NULL), 0)::DOUBLE AS anonymous_revenue,
       anonymous_revenue / nullif(raw_revenue, 0) AS revenue_share
FROM audited
