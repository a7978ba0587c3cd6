-- uses: typed_feed
SELECT atm_feed.*, withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count FROM atm_feed JOIN typed_feed USING (seq)
