SELECT * EXCLUDE (record, reason) REPLACE (price::DOUBLE AS price)
FROM checked_records
WHERE reason IS NULL
