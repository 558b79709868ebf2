SELECT customer_id,
       max(invoice_ts) FILTER (invoice_ts <= (SELECT cutoff FROM retail_span)) AS last_seen_ts,
       min(invoice_ts) FILTER (invoice_ts > (SELECT cutoff FROM retail_span)) AS returned_ts,
       spend::DOUBLE AS outcome_spend, date_part('day', returned_ts - last_seen_ts) AS silent_days
FROM retail JOIN later_spend USING (customer_id) SEMI JOIN training USING (customer_id)
GROUP BY customer_id, spend
