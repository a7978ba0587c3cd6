-- uses: file_lines, file_headers
WITH raw AS (
    SELECT file_id, record_no, usable, len(cells) > len(header) AS overlong,
        cells[list_position(header, 'dt')] AS dt,
        cells[list_position(header, 'atm_id')] AS atm_id,
        cells[list_position(header, 'region')] AS region,
        cells[coalesce(list_position(header, 'total_withdrawn_amount_kwd'),
            list_position(header, 'withdrawn_kwd'))] AS a,
        cells[coalesce(list_position(header, 'total_withdraw_txn_count'),
            list_position(header, 'withdraw_count'))] AS b,
        cells[coalesce(list_position(header, 'total_deposited_amount_kwd'),
            list_position(header, 'deposited_kwd'))] AS c,
        cells[coalesce(list_position(header, 'total_deposit_txn_count'), list_position(header, 'deposit_count'))] AS d,
        cells[list_position(header, 'reported_dt')] AS reported_dt,
        cells[list_position(header, 'dup_flag')] AS dup_flag
    FROM file_lines JOIN file_headers USING (file_id)
    WHERE record_no > 0
)
SELECT file_id, record_no, @day(dt) AS dt, @text(atm_id) AS atm_id, @text(region) AS region,
    @number(a) AS withdrawn_kwd, @number(b) AS withdraw_count, @number(c) AS deposited_kwd, @number(d) AS deposit_count,
    @time(reported_dt) AS reported_dt, @text(dup_flag) AS dup_flag, @flagged(dup_flag) AS flagged, usable, overlong
FROM raw
