-- uses: daily
WITH days AS (
    SELECT atm_id, dt, region,
        row_number() OVER (PARTITION BY atm_id ORDER BY dt)
            - row_number() OVER (PARTITION BY atm_id, region ORDER BY dt) AS island
    FROM daily WHERE region IS NOT NULL
)
SELECT atm_id, min(dt) AS valid_from, lead(min(dt)) OVER (PARTITION BY atm_id ORDER BY min(dt)) - 1 AS valid_to,
    region, count(*) AS n_days
FROM days
GROUP BY atm_id, region, island
