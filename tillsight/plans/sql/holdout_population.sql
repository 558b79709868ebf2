WITH sides AS (
    SELECT customer_id,
           count(*) FILTER (invoice_ts <= (SELECT cutoff FROM retail_span)) AS up_to_cutoff,
           count(*) FILTER (invoice_ts > (SELECT cutoff FROM retail_span)) AS after_cutoff
    FROM retail
    GROUP BY customer_id
)
SELECT status, (SELECT cutoff FROM retail_span) AS cutoff_ts, count(customer_id) AS customers,
       coalesce(sum(up_to_cutoff), 0)::BIGINT AS history_lines,
       coalesce(sum(after_cutoff), 0)::BIGINT AS outcome_lines
FROM unnest(['returning', 'churned', 'new']) AS statuses(status)
LEFT JOIN sides
    ON status = if(up_to_cutoff = 0, 'new', if(after_cutoff = 0, 'churned', 'returning'))
GROUP BY status
