-- uses: daily
SELECT * FROM daily ORDER BY atm_id, dt LIMIT 5
