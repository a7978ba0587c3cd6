-- uses: keyed_feed
SELECT count(*) - count(DISTINCT (atm_id, dt)) AS n_duplicate_keys FROM keyed_feed
