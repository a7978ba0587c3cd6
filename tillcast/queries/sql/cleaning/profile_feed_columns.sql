-- uses: file_lines, file_headers, file_records
WITH spellings(column_name, target, preference) AS (
    VALUES ('dt', 'dt', 1), ('atm_id', 'atm_id', 1), ('region', 'region', 1),
        ('reported_dt', 'reported_dt', 1), ('dup_flag', 'dup_flag', 1),
        ('total_withdrawn_amount_kwd', 'withdrawn_kwd', 1), ('withdrawn_kwd', 'withdrawn_kwd', 2),
        ('total_withdraw_txn_count', 'withdraw_count', 1), ('withdraw_count', 'withdraw_count', 2),
        ('total_deposited_amount_kwd', 'deposited_kwd', 1), ('deposited_kwd', 'deposited_kwd', 2),
        ('total_deposit_txn_count', 'deposit_count', 1), ('deposit_count', 'deposit_count', 2)
), fields AS (
    SELECT file_id, CAST(generate_subscripts(header, 1) AS INT) AS column_no, unnest(header) AS column_name
    FROM file_headers
), named AS (
    SELECT file_id, column_no, column_name,
        if(row_number() OVER (PARTITION BY file_id, target ORDER BY preference, column_no) = 1, target, NULL) AS read_as
    FROM fields LEFT JOIN spellings USING (column_name)
), sound AS (
    SELECT file_id, record_no, cells, usable AND NOT flagged AND dt IS NOT NULL AND atm_id IS NOT NULL AS kept
    FROM file_lines JOIN file_records USING (file_id, record_no)
    WHERE NOT overlong
), placed AS (
    SELECT *, cells[column_no] AS cell FROM named LEFT JOIN sound USING (file_id)
)
SELECT file_id, column_no, column_name, read_as, count(record_no) - count(@text(cell)) AS n_missing,
    count(@text(cell)) AS n_values, count(@number(cell)) AS n_numbers,
    coalesce(list_slice(list(@text(cell) ORDER BY record_no) FILTER (kept), 1, 5), []) AS sample_values
FROM placed
GROUP BY file_id, column_no, column_name, read_as
