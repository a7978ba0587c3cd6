-- uses: daily, deployed_ses
WITH errors AS (
    SELECT atm_id, CAST((dt - last_train_dt + 6) // 7 AS INT) AS age_week,
        withdrawn_kwd - @or_zero(ses_level_kwd) AS miss
    FROM daily JOIN deployed_ses USING (atm_id)
    WHERE dt > last_train_dt
)
SELECT age_week, count(*) AS n_pairs, count(DISTINCT atm_id) AS n_machines, @rms(miss) AS rmse_kwd,
    avg(abs(miss)) AS mae_kwd
FROM errors
GROUP BY age_week
