WITH bought AS (
    SELECT segment, stock_code,
           count(DISTINCT customer_id) FILTER (quantity > 0 AND NOT is_cancellation) AS buyers,
           coalesce(sum(quantity), 0)::BIGINT AS net_units,
           coalesce(sum(line_total), 0)::DOUBLE AS revenue
    FROM retail JOIN scored USING (customer_id)
    WHERE stock_code IS NOT NULL
    GROUP BY segment, stock_code
)
SELECT bought.*, buyers / customers AS buyer_share,
       buyer_share / nullif(sum(buyers) OVER (PARTITION BY stock_code)
                            / (SELECT count(*) FROM scored), 0) AS lift,
       row_number() OVER (PARTITION BY segment ORDER BY buyers DESC, stock_code) AS product_rank
FROM bought JOIN (SELECT segment, count(*) AS customers FROM scored GROUP BY segment) USING (segment)
