-- uses: build_feature_matrix
SELECT atm_id, dt, COLUMNS('^withdrawn_kwd') FROM build_feature_matrix
