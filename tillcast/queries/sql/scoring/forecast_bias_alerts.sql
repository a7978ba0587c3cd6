-- uses: daily, deployed_ses
WITH machines AS (
    SELECT atm_id, count(*) AS n_days, @or_zero(ses_level_kwd) AS level_kwd, avg(withdrawn_kwd) - level_kwd AS bias_kwd,
        sqrt(var_samp(withdrawn_kwd) / count(*)) AS noise
    FROM daily JOIN deployed_ses USING (atm_id)
    WHERE dt > last_train_dt
    GROUP BY atm_id, ses_level_kwd
)
SELECT * EXCLUDE (noise), if(noise > 1e-6, bias_kwd / noise, NULL) AS t_score, abs(bias_kwd) - 3 * noise AS priority_kwd
FROM machines
WHERE n_days >= 14 AND priority_kwd > 1e-6
