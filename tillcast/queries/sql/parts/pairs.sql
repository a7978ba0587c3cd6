-- uses: impute_actuals, submissions
SELECT dt, atm_id, withdrawn_kwd, @or_zero(amount) AS predicted_kwd,
    withdrawn_kwd - predicted_kwd AS error_kwd, withdraw_count - @whole(number) AS error_cnt
FROM impute_actuals JOIN (@if_short(submissions)) USING (atm_id, dt)
