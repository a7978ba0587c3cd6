-- uses: daily
WITH amounts AS (
    SELECT atm_id, dt, round(withdrawn_kwd, 3) AS y FROM daily
)
SELECT now.atm_id, lag_days, count(was.y) AS n_pairs,
    CASE WHEN count(was.y) >= 3 AND count(DISTINCT was.y) > 1 AND count(DISTINCT now.y) FILTER (was.y IS NOT NULL) > 1
        THEN corr(now.y, was.y)
    END AS correlation
FROM (SELECT *, CAST(unnest(range(1, 15)) AS INT) AS lag_days FROM amounts) AS now
LEFT JOIN amounts AS was ON was.atm_id = now.atm_id AND was.dt = now.dt - lag_days
GROUP BY 1, 2
