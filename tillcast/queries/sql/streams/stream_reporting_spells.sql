-- uses: daily
WITH days AS (
    SELECT *, count(*) FILTER (step > 3) OVER (PARTITION BY atm_id ORDER BY dt) AS spell
    FROM (SELECT *, dt - lag(dt) OVER (PARTITION BY atm_id ORDER BY dt) AS step FROM daily)
)
SELECT atm_id, min(dt) AS first_dt, max(dt) AS last_dt, CAST(sum(n_reports) AS BIGINT) AS n_reports,
    sum(withdrawn_kwd) AS withdrawn_kwd
FROM days
GROUP BY atm_id, spell
