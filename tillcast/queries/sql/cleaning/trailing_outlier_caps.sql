-- uses: daily
SELECT atm_id, dt, withdrawn_kwd, CAST(count(*) OVER past AS INT) AS n_prior,
    CASE WHEN n_prior >= 14 THEN quantile_cont(withdrawn_kwd, 0.995) OVER past END AS cap_kwd,
    least(withdrawn_kwd, cap_kwd) AS capped_kwd
FROM daily
WINDOW past AS (PARTITION BY atm_id ORDER BY dt RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
