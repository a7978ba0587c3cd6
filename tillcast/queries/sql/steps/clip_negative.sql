-- uses: standardize_feed
SELECT seq, withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count FROM standardize_feed
