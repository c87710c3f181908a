-- with: upload_records
SELECT upload_id, file_name, record_no::INT AS record_no, reason, record
FROM upload_records WHERE reason IS NOT NULL
UNION ALL
SELECT upload_id, file_name, NULL, 'bad_file_type', NULL FROM upload_files
WHERE lower(right(file_name, 4)) NOT IN ('.csv', '.tsv')
