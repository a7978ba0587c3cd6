-- uses: usable_feed
SELECT DISTINCT atm_id, dt, withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count FROM usable_feed
