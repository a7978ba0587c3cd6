SELECT dt, atm_id, withdrawn_kwd, withdraw_count FROM atm_actuals
