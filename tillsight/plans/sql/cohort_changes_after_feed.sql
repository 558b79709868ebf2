SELECT customer_id, coalesce(totals.cohort, 'none') AS old_cohort, merged.cohort AS new_cohort,
       coalesce(totals.n_lines, 0) AS old_lines, merged.n_lines - old_lines AS added_lines
FROM merged_totals AS merged LEFT JOIN totals USING (customer_id)
WHERE old_cohort <> new_cohort
