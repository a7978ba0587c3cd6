-- uses: keyed_feed
SELECT seq, atm_id, dt FROM keyed_feed
