-- uses: file_lines
WITH headers AS (
    SELECT file_id, [lower(@trimmed(cell)) FOR cell IN cells] AS header FROM file_lines WHERE record_no = 0
)
SELECT file_id, file_name, coalesce(header, []) AS header,
    coalesce(list_has_all(header, ['dt', 'atm_id']), false) AS usable
FROM feed_files LEFT JOIN headers USING (file_id)
