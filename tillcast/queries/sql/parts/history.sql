-- uses: keyed_feed
SELECT atm_id, dt, seq, @or_zero(withdrawn_kwd) AS withdrawn_kwd, @or_zero(withdraw_count) AS withdraw_count
FROM keyed_feed
