SELECT * EXCLUDE (source) REPLACE (price::DOUBLE AS price, line_total::DOUBLE AS line_total)
FROM source_lines
WHERE source = 'on_time'
