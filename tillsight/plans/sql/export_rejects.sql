SELECT file_id, record, reason
FROM checked_records
WHERE reason IS NOT NULL
