-- uses: typed_feed
SELECT * FROM typed_feed WHERE dt IS NOT NULL AND atm_id IS NOT NULL
