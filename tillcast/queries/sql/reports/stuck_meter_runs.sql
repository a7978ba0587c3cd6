-- uses: usable_feed
WITH days AS (
    SELECT atm_id, dt, round(sum(withdrawn_kwd), 3) AS amount FROM usable_feed WHERE withdrawn_kwd > 0 GROUP BY ALL
), islands AS (
    SELECT *, dt - CAST(row_number() OVER (PARTITION BY atm_id, amount ORDER BY dt) AS INT) AS island FROM days
)
SELECT atm_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_days, amount AS withdrawn_kwd
FROM islands
GROUP BY atm_id, amount, island
HAVING count(*) >= 5
