SELECT customer_id, merged.first_ts, merged.last_ts, merged.n_invoices, merged.n_cancelled,
       merged.n_unique_products, merged.net_quantity, merged.net_spend::DOUBLE AS net_spend,
       CASE WHEN totals.cohort IS NULL THEN 'inserted'
            WHEN customer_id IN (SELECT customer_id FROM added) THEN 'updated'
            ELSE 'unchanged' END AS status
FROM merged_totals AS merged LEFT JOIN totals USING (customer_id)
