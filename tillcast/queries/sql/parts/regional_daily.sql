-- uses: daily
SELECT atm_id, dt, withdrawn_kwd, n_reports, coalesce(atm_metadata.region, 'unknown') AS region
FROM daily LEFT JOIN atm_metadata USING (atm_id)
