SELECT stock_code, description, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       sum(worth)::DOUBLE AS revenue, stock_code IN (FROM fee_codes) AS is_non_product
FROM audited
WHERE NOT regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]?')
GROUP BY stock_code, description
