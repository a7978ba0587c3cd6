-- uses: capped, daily
SELECT capped.* REPLACE (daily.region AS region) FROM capped JOIN daily USING (atm_id, dt)
