WITH
cells AS (
    SELECT month_end, unnest((SELECT list(DISTINCT segment) FROM scored)) AS segment
    FROM retail_months
),
booked AS (
    SELECT last_day(invoice_ts) AS month_end, segment, retail.*
    FROM retail JOIN scored USING (customer_id)
)
SELECT month_end, segment, coalesce(sum(line_total), 0)::DOUBLE AS revenue,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT invoice) AS n_invoices
FROM cells LEFT JOIN booked USING (month_end, segment)
GROUP BY month_end, segment
