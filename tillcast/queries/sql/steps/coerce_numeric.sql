SELECT * REPLACE (@number(withdrawn_kwd) AS withdrawn_kwd, @number(withdraw_count) AS withdraw_count) FROM atm_actuals
