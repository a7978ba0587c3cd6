-- uses: file_headers, file_records
WITH counts AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (overlong) AS n_long FROM file_records GROUP BY file_id
)
SELECT file_id, file_name, usable,
    [name FOR name IN ['dt', 'atm_id'] IF NOT list_contains(header, name)] AS missing_required,
    [
        spellings[1] FOR spellings IN [
            ['withdrawn_kwd', 'total_withdrawn_amount_kwd'], ['withdraw_count', 'total_withdraw_txn_count'],
            ['deposited_kwd', 'total_deposited_amount_kwd'], ['deposit_count', 'total_deposit_txn_count']
        ] IF list_has_any(header, spellings)
    ] AS measures,
    coalesce(n, 0) AS n_records, coalesce(n_long, 0) AS n_overlong
FROM file_headers LEFT JOIN counts USING (file_id)
