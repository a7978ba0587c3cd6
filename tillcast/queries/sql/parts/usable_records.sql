-- uses: file_records
SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS seq
FROM file_records
WHERE usable AND NOT overlong AND NOT flagged AND dt IS NOT NULL AND atm_id IS NOT NULL
