SELECT * REPLACE (price::DOUBLE AS price, line_total::DOUBLE AS line_total)
FROM cleaned
