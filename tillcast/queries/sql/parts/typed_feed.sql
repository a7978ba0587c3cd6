SELECT seq, @day(dt) AS dt, @text(atm_id) AS atm_id, @text(region) AS region,
    @number(total_withdrawn_amount_kwd) AS withdrawn_kwd, @number(total_withdraw_txn_count) AS withdraw_count,
    @number(total_deposited_amount_kwd) AS deposited_kwd, @number(total_deposit_txn_count) AS deposit_count,
    @time(reported_dt) AS reported_dt, @text(dup_flag) AS dup_flag,
    @day(reported_dt) AS report_day, @flagged(dup_flag) AS flagged
FROM atm_feed
