-- uses: typed_feed
SELECT seq, dt, atm_id, region,
    @clipped(withdrawn_kwd) AS withdrawn_kwd, @clipped(withdraw_count) AS withdraw_count,
    @clipped(deposited_kwd) AS deposited_kwd, @clipped(deposit_count) AS deposit_count, reported_dt,
    CASE WHEN dt IS NULL OR atm_id IS NULL THEN 'bad_key' WHEN flagged THEN 'flagged' ELSE 'kept' END AS status
FROM typed_feed
