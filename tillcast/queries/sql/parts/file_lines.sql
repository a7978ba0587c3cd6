-- Every record of every file as a list of cells. The header is record 0.
WITH files AS (
    SELECT file_id,
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM feed_files
), records AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM files
)
SELECT file_id, record_no,
    [
        if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)
    ] AS cells
FROM records
