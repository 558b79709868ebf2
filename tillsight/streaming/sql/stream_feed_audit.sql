WITH judged AS (
    SELECT arrived_at, invoice_ts,
           CASE WHEN customer_id IS NULL THEN 'anonymous'
                WHEN row_number() OVER (
                    PARTITION BY invoice, stock_code, description, quantity, invoice_ts, price,
                                 customer_id, country
                    ORDER BY arrived_at, feed_id) > 1 THEN 'duplicate'
                WHEN price IS NULL OR price <= 0 THEN 'bad_price'
                WHEN stock_code IN (FROM fee_codes) THEN 'non_product'
                ELSE 'kept' END AS fate
    FROM invoice_feed
)
SELECT arrived_at::DATE AS arrival_date, count(*) AS received,
       count(*) FILTER (fate = 'anonymous') AS anonymous,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'bad_price') AS bad_price,
       count(*) FILTER (fate = 'non_product') AS non_product,
       count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (arrived_at > invoice_ts + INTERVAL 7 DAY) AS late
FROM judged
GROUP BY arrival_date
