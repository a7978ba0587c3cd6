SELECT seq, @day(dt) AS dt, @text(atm_id) AS atm_id,
    @number(predicted_withdrawn_kwd) AS amount, @number(predicted_withdraw_count) AS number
FROM submitted_forecasts
