SELECT customer_id, segment, min(invoice_ts) AS returned_ts,
       date_part('day', min(invoice_ts) - last_ts) AS silent_days,
       coalesce(sum(line_total), 0)::DOUBLE AS revenue_since
FROM source_lines JOIN scored USING (customer_id) JOIN totals USING (customer_id)
WHERE source = 'feed' AND recency > 90 AND invoice_ts > (SELECT latest FROM retail_span)
GROUP BY customer_id, segment, last_ts
