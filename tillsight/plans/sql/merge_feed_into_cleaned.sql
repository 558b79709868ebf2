SELECT * REPLACE (price::DOUBLE AS price, line_total::DOUBLE AS line_total)
FROM (
    SELECT *, NULL::TIMESTAMP AS first_arrived_at FROM cleaned
    UNION ALL
    SELECT a.*, min(f.arrived_at)
    FROM added AS a
    JOIN invoice_feed AS f
        ON a.customer_id = f.customer_id AND a.invoice_ts = f.invoice_ts AND a.price = f.price
       AND (a.invoice, a.stock_code, a.description, a.quantity, a.country)
           IS NOT DISTINCT FROM (f.invoice, f.stock_code, f.description, f.quantity, f.country)
    GROUP BY ALL
)
