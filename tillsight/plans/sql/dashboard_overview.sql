SELECT 'summary' AS section,
       unnest(['Customers', 'Transactions', 'Total Revenue', 'Date Range']) AS metric,
       unnest([format('{:,}', n_customers), format('{:,}', n_transactions),
               format('£{:,}', round_even(total_revenue::DOUBLE, 0)::BIGINT),
               date_range]) AS display
FROM summary
UNION ALL
SELECT 'monthly', month_end::VARCHAR, format('£{:,}', round_even(revenue::DOUBLE, 0)::BIGINT)
FROM monthly
