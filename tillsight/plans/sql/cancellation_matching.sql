WITH
cancelled AS (
    SELECT customer_id, invoice, stock_code, min(invoice_ts) AS cancelled_ts,
           coalesce(sum(line_total), 0)::DOUBLE AS cancelled_value
    FROM cleaned
    WHERE is_cancellation AND stock_code IS NOT NULL
    GROUP BY ALL
),
bought AS (FROM cleaned WHERE NOT is_cancellation AND quantity > 0 AND invoice IS NOT NULL)
SELECT c.*, b.invoice AS purchase_invoice, b.invoice_ts AS purchase_ts,
       date_part('day', c.cancelled_ts - b.invoice_ts) AS days_to_cancel
FROM cancelled AS c
LEFT JOIN bought AS b
    ON b.customer_id = c.customer_id AND b.stock_code = c.stock_code
   AND b.invoice_ts <= c.cancelled_ts
QUALIFY row_number() OVER (
    PARTITION BY c.customer_id, c.invoice, c.stock_code
    ORDER BY b.invoice_ts DESC, b.invoice DESC) = 1
