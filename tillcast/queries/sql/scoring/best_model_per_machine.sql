-- uses: history, daily, train_all_models
WITH starts AS (
    SELECT atm_id, max(dt) - 13 AS start FROM daily GROUP BY atm_id
), earlier AS (
    SELECT * FROM history JOIN starts USING (atm_id) WHERE dt < start
), errors AS (
    SELECT atm_id, count(*) AS n_holdout, sqrt(avg((withdrawn_kwd - last_withdrawn_kwd) ** 2)) AS a,
        sqrt(avg((withdrawn_kwd - ma_kwd) ** 2)) AS b, sqrt(avg((withdrawn_kwd - ses_level_kwd) ** 2)) AS c
    FROM daily JOIN starts USING (atm_id) LEFT JOIN (@models_of(earlier)) USING (atm_id)
    WHERE dt >= start
    GROUP BY atm_id
)
SELECT atm_id, n_holdout,
    if(a < 1e-6, 0, a) AS rmse_naive, if(b < 1e-6, 0, b) AS rmse_moving_average, if(c < 1e-6, 0, c) AS rmse_ses,
    CASE
        WHEN rmse_ses IS NULL OR rmse_ses <= least(rmse_naive, rmse_moving_average) + 1e-6 THEN 'ses'
        WHEN rmse_moving_average <= rmse_naive + 1e-6 THEN 'moving_average'
        ELSE 'naive'
    END AS best_model,
    CASE best_model WHEN 'ses' THEN ses_level_kwd WHEN 'naive' THEN last_withdrawn_kwd ELSE ma_kwd END AS level_kwd
FROM errors JOIN train_all_models USING (atm_id)
