SELECT customer_id, invoice_ts AS last_seen_ts, invoice_ts + INTERVAL 90 DAY AS alert_ts,
       lead(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS returned_ts
FROM (SELECT DISTINCT customer_id, invoice_ts FROM cleaned)
QUALIFY coalesce(returned_ts > alert_ts, true) AND alert_ts <= (SELECT max(invoice_ts) FROM cleaned)
