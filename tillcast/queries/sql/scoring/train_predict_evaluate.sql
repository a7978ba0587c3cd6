-- uses: train_all_models, distinct_requests, impute_actuals
WITH wanted AS (
    SELECT *, NULL AS amount, NULL AS number FROM distinct_requests
), scored AS (
    SELECT withdrawn_kwd, withdraw_count, models.*
    FROM impute_actuals JOIN (@if_short(wanted)) USING (atm_id, dt)
    LEFT JOIN train_all_models AS models ON models.atm_id = impute_actuals.atm_id AND NOT filled
)
SELECT 'naive' AS model, count(*) AS n_pairs,
    sqrt(avg((withdrawn_kwd - @or_zero(last_withdrawn_kwd)) ** 2)) AS rmse_kwd,
    sqrt(avg((withdraw_count - @nearly_whole(last_withdraw_count)) ** 2)) AS rmse_cnt
FROM scored
UNION ALL
SELECT 'moving_average', count(*), sqrt(avg((withdrawn_kwd - @or_zero(ma_kwd)) ** 2)),
    sqrt(avg((withdraw_count - @nearly_whole(ma_cnt)) ** 2))
FROM scored
UNION ALL
SELECT 'ses', count(*), sqrt(avg((withdrawn_kwd - @or_zero(ses_level_kwd)) ** 2)),
    sqrt(avg((withdraw_count - @nearly_whole(ses_level_cnt)) ** 2))
FROM scored
