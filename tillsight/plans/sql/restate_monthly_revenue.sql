WITH
retail_now AS (
    FROM source_lines JOIN merged_totals USING (customer_id)
    WHERE source = 'merged' AND cohort = 'retail'
),
months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(invoice_ts)), max(invoice_ts),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM retail_now
),
restated AS (
    SELECT month_end, coalesce(sum(line_total), 0) AS revenue
    FROM months LEFT JOIN retail_now ON last_day(invoice_ts) = month_end
    GROUP BY month_end
)
SELECT month_end, monthly.revenue::DOUBLE AS old_revenue, restated.revenue::DOUBLE AS new_revenue,
       CASE WHEN monthly.revenue IS NULL THEN 'inserted'
            WHEN restated.revenue IS NULL THEN 'deleted'
            WHEN monthly.revenue <> restated.revenue THEN 'updated'
            ELSE 'unchanged' END AS status
FROM monthly FULL JOIN restated USING (month_end)
