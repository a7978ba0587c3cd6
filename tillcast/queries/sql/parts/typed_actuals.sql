SELECT seq, @day(dt) AS dt, @text(atm_id) AS atm_id,
    @number(withdrawn_kwd) AS withdrawn_kwd, @number(withdraw_count) AS withdraw_count
FROM atm_actuals
