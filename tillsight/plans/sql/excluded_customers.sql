SELECT customer_id,
       CASE WHEN cohort = 'excluded' THEN 'negative_spend'
            WHEN net_spend < 0 THEN 'wholesale and negative_spend'
            ELSE 'wholesale' END AS reason,
       units_per_invoice, net_spend::DOUBLE AS net_spend
FROM totals
WHERE cohort <> 'retail'
