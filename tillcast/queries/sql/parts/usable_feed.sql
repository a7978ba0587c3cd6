-- uses: keyed_feed
SELECT * FROM keyed_feed WHERE NOT flagged
