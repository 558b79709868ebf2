SELECT * EXCLUDE (cutoff_ts)
FROM features
WHERE cutoff_ts > (SELECT latest FROM retail_span)
