WITH
sides AS (
    SELECT cutoff_ts > (SELECT cutoff FROM retail_span) AS is_now,
           COLUMNS(* EXCLUDE (cutoff_ts, customer_id))::DOUBLE
    FROM features
    WHERE cutoff_ts >= (SELECT cutoff FROM retail_span)
),
shares AS (
    SELECT *, count_if(is_now) OVER up_to / nullif(count_if(is_now) OVER every, 0)
              - count_if(NOT is_now) OVER up_to / nullif(count_if(NOT is_now) OVER every, 0) AS gap
    FROM (UNPIVOT sides ON COLUMNS(* EXCLUDE (is_now)) INTO NAME feature VALUE value)
    WINDOW every AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, avg(value) FILTER (NOT is_now) AS mean_before,
       avg(value) FILTER (is_now) AS mean_after, max(abs(gap)) AS ks_distance
FROM shares
GROUP BY feature
