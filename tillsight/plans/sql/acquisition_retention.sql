WITH acquired AS (
    SELECT customer_id, last_day(min(invoice_ts)) AS acquired_month_end,
           count(*) OVER (PARTITION BY last_day(min(invoice_ts))) AS acquired_customers
    FROM retail
    GROUP BY customer_id
)
SELECT acquired_month_end, month_end,
       date_diff('month', acquired_month_end, month_end)::INTEGER AS months_since,
       acquired_customers, count(DISTINCT retail.customer_id) AS active_customers,
       active_customers / acquired_customers AS retention_rate,
       coalesce(sum(line_total), 0)::DOUBLE AS revenue,
       (sum(coalesce(sum(line_total), 0)) OVER (
           PARTITION BY acquired_month_end ORDER BY month_end))::DOUBLE AS cumulative_revenue
FROM acquired
JOIN retail_months ON month_end >= acquired_month_end
LEFT JOIN retail ON retail.customer_id = acquired.customer_id AND last_day(invoice_ts) = month_end
GROUP BY acquired_month_end, month_end, acquired_customers
