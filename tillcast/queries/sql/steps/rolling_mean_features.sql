-- uses: features_with_nulls
SELECT atm_id, dt, withdrawn_kwd, COLUMNS('^withdrawn_kwd_ma') FROM features_with_nulls
