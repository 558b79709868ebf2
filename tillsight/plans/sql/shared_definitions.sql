-- The terms that the statements of all jobs build on. DuckDB evaluates only those in use.
WITH
export_records AS (
    SELECT file_id, unnest(regexp_split_to_array(text, '\r?\n')[2:]) AS record
    FROM (
        -- Latin-1: every byte is the character of that number.
        SELECT file_id,
               array_to_string([chr(('0x' || pair)::INTEGER)
                                FOR pair IN regexp_extract_all(hex(content), '..')], '') AS text
        FROM invoice_exports
    )
),
export_fields AS (
    SELECT file_id, record,
           regexp_full_match(record || ',', '(("([^"]|"")*"|[^,"]*),){8}') AS has_eight,
           [nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(record || ',', '("([^"]|"")*"|[^,"]*),', 1)] AS f
    FROM export_records
    WHERE record <> ''
),
checked_records AS (
    SELECT file_id, record, f[1] AS invoice, f[2] AS stock_code, f[3] AS description,
           try_cast(f[4] AS INTEGER) AS quantity, try_cast(f[5] AS TIMESTAMP) AS invoice_ts,
           try_cast(f[6] AS DECIMAL(12, 3)) AS price,
           try_cast(split_part(f[7], '.', 1) AS BIGINT) AS customer_id, f[8] AS country,
           CASE
               WHEN NOT has_eight THEN 'field_count'
               WHEN f[4] IS NOT NULL
                   AND (quantity IS NULL OR NOT regexp_full_match(f[4], '[+-]?\d+'))
                   THEN 'quantity'
               WHEN invoice_ts IS NULL OR invoice_ts::VARCHAR <> f[5] OR length(f[5]) <> 19
                   THEN 'invoice_ts'
               WHEN NOT regexp_full_match(f[6], '-?\d{1,9}(\.\d{1,3})?') THEN 'price'
               WHEN f[7] IS NOT NULL
                   AND (customer_id IS NULL OR NOT regexp_full_match(f[7], '[+-]?\d+(\.0)?'))
                   THEN 'customer_id'
           END AS reason
    FROM export_fields
),
fee_codes AS (
    SELECT unnest(['POST', 'DOT', 'M', 'C2', 'D', 'ADJUST', 'ADJUST2', 'BANK CHARGES', 'CRUK',
                   'TEST001', 'TEST002']) AS stock_code
),
feed_lines AS NOT MATERIALIZED (
    SELECT * EXCLUDE (feed_id, arrived_at) FROM invoice_feed
),

-- Cleaning and the cohort rules apply to each of these sources on its own.
source_rows AS NOT MATERIALIZED (
    SELECT 'ledger' AS source, * FROM invoice_lines
    UNION ALL SELECT 'feed', * FROM feed_lines
    UNION ALL SELECT 'merged', * FROM invoice_lines
    UNION ALL SELECT 'merged', * FROM feed_lines
    UNION ALL SELECT 'on_time', * EXCLUDE (feed_id, arrived_at) FROM invoice_feed
              WHERE arrived_at <= invoice_ts + INTERVAL 7 DAY
    UNION ALL SELECT 'exports', * EXCLUDE (file_id, record, reason) FROM checked_records
              WHERE reason IS NULL
),
source_lines AS NOT MATERIALIZED (
    SELECT DISTINCT *, coalesce(starts_with(invoice, 'C'), false) AS is_cancellation,
           quantity * price::DECIMAL(24, 3) AS line_total
    FROM source_rows ANTI JOIN fee_codes USING (stock_code)
    WHERE customer_id IS NOT NULL AND price > 0
),
source_totals AS NOT MATERIALIZED (
    SELECT source, customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
           count(*) AS n_lines, count(DISTINCT invoice) AS n_invoices,
           count(DISTINCT invoice) FILTER (is_cancellation) AS n_cancelled,
           count(DISTINCT stock_code) AS n_unique_products,
           coalesce(sum(quantity), 0)::BIGINT AS net_quantity,
           coalesce(sum(line_total), 0) AS net_spend,
           net_quantity / nullif(n_invoices, 0) AS units_per_invoice,
           coalesce(n_cancelled / nullif(n_invoices, 0), 0) AS return_rate,
           CASE WHEN net_quantity > 1000 * n_invoices THEN 'wholesale'
                WHEN net_spend < 0 THEN 'excluded'
                ELSE 'retail' END AS cohort
    FROM source_lines
    GROUP BY source, customer_id
),
cleaned AS (SELECT * EXCLUDE (source) FROM source_lines WHERE source = 'ledger'),
totals AS (SELECT * EXCLUDE (source) FROM source_totals WHERE source = 'ledger'),
merged_totals AS (SELECT * EXCLUDE (source) FROM source_totals WHERE source = 'merged'),
added AS (SELECT * EXCLUDE (source) FROM source_lines WHERE source = 'feed' EXCEPT FROM cleaned),
labelled AS (SELECT cleaned.*, cohort FROM cleaned JOIN totals USING (customer_id)),
retail AS (SELECT * FROM labelled WHERE cohort = 'retail'),
retail_span AS (
    SELECT min(invoice_ts) AS earliest, max(invoice_ts) AS latest,
           max(invoice_ts) - INTERVAL 90 DAY AS cutoff
    FROM retail
),
retail_months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', earliest), latest,
                                           INTERVAL 1 MONTH))) AS month_end
    FROM retail_span
),
monthly AS (
    SELECT month_end, coalesce(sum(line_total), 0) AS revenue
    FROM retail_months LEFT JOIN retail ON last_day(invoice_ts) = month_end
    GROUP BY month_end
),
summary AS (
    SELECT count(DISTINCT customer_id) AS n_customers, count(DISTINCT invoice) AS n_transactions,
           coalesce(sum(line_total), 0) AS total_revenue,
           min(invoice_ts)::DATE || ' to ' || max(invoice_ts)::DATE AS date_range
    FROM retail
),

-- Every raw row with the step of the cleaning at which it goes; 6 if it stays.
audited AS (
    SELECT *, coalesce(quantity * price::DECIMAL(24, 3), 0) AS worth,
           CASE WHEN customer_id IS NULL THEN 1
                WHEN row_number() OVER (PARTITION BY invoice, stock_code, description, quantity,
                                        invoice_ts, price, customer_id, country) > 1 THEN 2
                WHEN price IS NULL THEN 3
                WHEN price <= 0 THEN 4
                WHEN stock_code IN (FROM fee_codes) THEN 5
                ELSE 6 END AS goes_at
    FROM invoice_lines
),

-- Scores rank the customers of each of these populations among themselves.
population_lines AS NOT MATERIALIZED (
    SELECT cohort AS population, NULL::DATE AS month_end, * FROM labelled
    UNION ALL SELECT 'history', NULL, * FROM retail
              WHERE invoice_ts <= (SELECT cutoff FROM retail_span)
    UNION ALL SELECT 'month', month_end, retail.*
              FROM retail_months JOIN retail ON invoice_ts::DATE <= month_end
),
population_metrics AS NOT MATERIALIZED (
    SELECT population, month_end, customer_id,
           date_part('day', max(max(invoice_ts)) OVER (PARTITION BY population, month_end)
                            - max(invoice_ts)) + 1 AS recency,
           count(DISTINCT invoice) AS frequency, coalesce(sum(line_total), 0) AS monetary,
           date_part('day', max(invoice_ts) - min(invoice_ts)) AS active_span_days,
           greatest(count(*) OVER (PARTITION BY population, month_end) - 1, 1) AS steps
    FROM population_lines
    GROUP BY population, month_end, customer_id
),
population_ranks AS NOT MATERIALIZED (
    SELECT *, rank() OVER (peers ORDER BY recency) AS recency_rank,
           row_number() OVER (peers ORDER BY frequency, customer_id) AS frequency_rank,
           row_number() OVER (peers ORDER BY monetary, customer_id) AS monetary_rank
    FROM population_metrics
    WINDOW peers AS (PARTITION BY population, month_end)
),
population_scores AS NOT MATERIALIZED (
    SELECT *, 6 - greatest(1, ceil(5 * (recency_rank - 1) / steps))::INTEGER AS r_score,
           greatest(1, ceil(5 * (frequency_rank - 1) / steps))::INTEGER AS f_score,
           greatest(1, ceil(5 * (monetary_rank - 1) / steps))::INTEGER AS m_score,
           round_even((f_score + m_score) / 2, 0)::INTEGER AS fm_score,
           [['Lost', 'Hibernating', 'At Risk', 'At Risk', 'Can''t Lose Them'],
            ['Hibernating', 'Hibernating', 'At Risk', 'At Risk', 'Can''t Lose Them'],
            ['About To Sleep', 'Need Attention', 'Loyal Customers', 'Loyal Customers',
             'Loyal Customers'],
            ['New Customers', 'Potential Loyalist', 'Loyal Customers', 'Loyal Customers',
             'Champions'],
            ['Promising', 'Potential Loyalist', 'Loyal Customers', 'Champions', 'Champions']
           ][r_score][fm_score] AS segment,
           active_span_days >= 30 AS has_sufficient_history,
           CASE WHEN active_span_days >= 30 THEN monetary::DOUBLE / active_span_days * 365
           END AS projected_annual_value
    FROM population_ranks
),
scored AS (FROM population_scores WHERE population = 'retail'),
scored_history AS (FROM population_scores WHERE population = 'history'),

-- Features and labels at every cutoff, and the features as of now.
viewpoints AS (
    SELECT unnest(generate_series(cutoff, earliest, -INTERVAL 90 DAY)) AS cutoff_ts FROM retail_span
    UNION ALL SELECT latest + INTERVAL 1 DAY FROM retail_span
),
features AS (
    SELECT cutoff_ts, customer_id, date_part('day', cutoff_ts - max(invoice_ts)) AS recency,
           count(DISTINCT invoice) AS frequency, coalesce(sum(line_total), 0)::DOUBLE AS monetary,
           date_part('day', cutoff_ts - min(invoice_ts)) AS tenure_days,
           count(DISTINCT stock_code) AS n_unique_products,
           coalesce(monetary / nullif(frequency, 0), 0) AS avg_order_value,
           coalesce(count(DISTINCT invoice) FILTER (is_cancellation) / nullif(frequency, 0), 0)
               AS return_rate
    FROM viewpoints JOIN retail ON invoice_ts <= cutoff_ts
    GROUP BY cutoff_ts, customer_id
),
rolling AS (
    SELECT *, (NOT EXISTS (
        FROM retail
        WHERE retail.customer_id = features.customer_id
          AND invoice_ts > cutoff_ts AND invoice_ts <= cutoff_ts + INTERVAL 90 DAY
    ))::INTEGER AS is_churned
    FROM features
    WHERE cutoff_ts <= (SELECT cutoff FROM retail_span)
),
training AS (
    SELECT * EXCLUDE (cutoff_ts) FROM rolling WHERE cutoff_ts = (SELECT cutoff FROM retail_span)
),
later_spend AS (
    SELECT customer_id, coalesce(sum(line_total), 0) AS spend
    FROM retail
    WHERE invoice_ts > (SELECT cutoff FROM retail_span)
    GROUP BY customer_id
),
gaps AS (
    SELECT customer_id, min(invoice_ts) AS ordered_at,
           date_part('day', min(invoice_ts) - lag(min(invoice_ts)) OVER (
               PARTITION BY customer_id ORDER BY min(invoice_ts))) AS gap_days
    FROM retail
    WHERE invoice IS NOT NULL
    GROUP BY customer_id, invoice
    QUALIFY gap_days IS NOT NULL
),

valid_scores AS (FROM score_log WHERE score BETWEEN 0 AND 1),
newest_scores AS (
    SELECT model, customer_id, score_id, scored_at, score
    FROM valid_scores
    QUALIFY row_number() OVER (
        PARTITION BY model, customer_id ORDER BY scored_at DESC, score_id DESC) = 1
),
tiers AS (
    SELECT customer_id, segment, recency, monetary AS historical_clv, score AS churn_probability,
           greatest(1, ceil(3 * (row_number() OVER (ORDER BY score, customer_id) - 1)
                            / greatest(count(*) OVER () - 1, 1)))::INTEGER AS risk,
           greatest(1, ceil(3 * (row_number() OVER (ORDER BY monetary, customer_id) - 1)
                            / greatest(count(*) OVER () - 1, 1)))::INTEGER AS worth
    FROM scored JOIN newest_scores USING (customer_id)
    WHERE model = 'live'
),
actions AS (
    SELECT * EXCLUDE (risk, worth), ['Low', 'Medium', 'High'][risk] AS risk_tier,
           ['Low', 'Medium', 'High'][worth] AS value_tier,
           [['No action', 'Occasional check-in', 'Loyalty rewards'],
            ['Monitor only', 'Standard newsletter', 'Proactive early access'],
            ['Cheap automated nudge', 'Automated retention email',
             'Urgent personal retention offer']][risk][worth] AS recommended_action
    FROM tiers
),
action_cells AS (
    SELECT risk_tier, value_tier, count(*) AS customers,
           round_even(sum(historical_clv)::DOUBLE / count(*), 0) AS avg_clv, recommended_action
    FROM actions
    GROUP BY ALL
),
outcomes AS (
    SELECT model, scored_at, customer_id, score, (score > 0.5)::INTEGER AS predicted, (NOT EXISTS (
        FROM retail
        WHERE retail.customer_id = logged.customer_id
          AND invoice_ts > scored_at AND invoice_ts <= scored_at + INTERVAL 90 DAY
    ))::INTEGER AS is_churned
    FROM valid_scores AS logged JOIN totals USING (customer_id)
    WHERE cohort = 'retail' AND first_ts <= scored_at
      AND scored_at <= (SELECT cutoff FROM retail_span)
    QUALIFY row_number() OVER (
        PARTITION BY model, scored_at, customer_id ORDER BY score_id DESC) = 1
)
