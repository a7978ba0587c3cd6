-- uses: daily
SELECT atm_id, dt, CAST(isodow(dt) - 1 AS INT) AS dow, CAST(day(dt) AS INT) AS dom, CAST(month(dt) AS INT) AS month
FROM daily
