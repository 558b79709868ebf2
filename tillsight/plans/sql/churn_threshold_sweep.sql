SELECT threshold_days, (SELECT count(*) FROM scored WHERE recency > threshold_days) AS churned,
       (SELECT avg((recency > threshold_days)::INTEGER) FROM scored) AS churn_rate,
       (SELECT coalesce(sum(monetary), 0)::DOUBLE FROM scored WHERE recency > threshold_days)
           AS churned_value,
       (SELECT count(*) FROM gaps WHERE gap_days > threshold_days) AS longer_gaps,
       (SELECT avg((gap_days > threshold_days)::INTEGER) FROM gaps) AS longer_gap_share
FROM unnest([30, 60, 90, 120, 150, 180]) AS thresholds(threshold_days)
