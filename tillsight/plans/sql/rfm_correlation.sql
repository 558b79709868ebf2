WITH measured AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS measure,
           unnest([recency, frequency, monetary::DOUBLE]) AS value, recency, frequency, monetary
    FROM scored
)
SELECT measure, nullif(corr(value, recency), 'NaN') AS recency,
       nullif(corr(value, frequency), 'NaN') AS frequency,
       nullif(corr(value, monetary), 'NaN') AS monetary
FROM unnest(['recency', 'frequency', 'monetary']) AS measures(measure)
LEFT JOIN measured USING (measure)
GROUP BY measure
