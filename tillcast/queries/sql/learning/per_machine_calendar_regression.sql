-- uses: capped
WITH days AS (
    SELECT atm_id, CAST(isodow(dt) - 1 AS INT) AS dow, withdrawn_kwd AS y, dt - max(dt) OVER (PARTITION BY atm_id) AS t
    FROM capped
), weekdays AS (
    SELECT atm_id, dow, avg(y) AS mean_y, avg(t) AS mean_t, count(*) AS n_days
    FROM days GROUP BY ALL HAVING count(*) >= 2
), slopes AS (
    SELECT atm_id, regr_slope(y - mean_y, t - mean_t) AS slope_kwd
    FROM days JOIN weekdays USING (atm_id, dow) GROUP BY atm_id HAVING count(DISTINCT dow) = 7
)
SELECT atm_id, dow, mean_y - slope_kwd * mean_t AS level_kwd, slope_kwd, n_days FROM weekdays JOIN slopes USING (atm_id)
