WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(invoice_ts)), max(invoice_ts),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM invoice_lines
)
SELECT month_end, coalesce(sum(worth), 0)::DOUBLE AS raw_revenue,
       sum(if(goes_at = 1, worth, 0))::DOUBLE AS anonymous,
       sum(if(goes_at = 2, worth, 0))::DOUBLE AS duplicates,
       sum(if(goes_at IN (3, 4), worth, 0))::DOUBLE AS bad_price,
       sum(if(goes_at = 5, worth, 0))::DOUBLE AS non_product,
       sum(if(goes_at = 6 AND cohort = 'wholesale', worth, 0))::DOUBLE AS wholesale,
       sum(if(goes_at = 6 AND cohort = 'excluded', worth, 0))::DOUBLE AS negative_spend,
       sum(if(goes_at = 6 AND cohort = 'retail', worth, 0))::DOUBLE AS retail
FROM months
LEFT JOIN audited ON last_day(invoice_ts) = month_end
LEFT JOIN totals USING (customer_id)
GROUP BY month_end
