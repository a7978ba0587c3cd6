-- uses: actuals
SELECT dt, atm_id, withdrawn_kwd, withdraw_count, seq FROM actuals
