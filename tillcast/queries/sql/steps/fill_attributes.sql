-- uses: capped
SELECT atm_id, dt, region FROM capped
