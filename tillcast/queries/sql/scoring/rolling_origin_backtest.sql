-- uses: history, daily
WITH cutoffs AS (
    SELECT last_day(DATE '2024-12-01' + to_months(CAST(unnest(range(6)) AS INT))) AS cutoff
), known AS (
    SELECT history.* REPLACE (cutoff || atm_id AS atm_id) FROM history JOIN cutoffs ON dt <= cutoff
), errors AS (
    SELECT cutoff, unnest(['naive', 'moving_average', 'ses']) AS model,
        withdrawn_kwd - unnest([@or_zero(last_withdrawn_kwd), @or_zero(ma_kwd), @or_zero(ses_level_kwd)]) AS miss
    FROM cutoffs
    LEFT JOIN daily ON dt > cutoff AND dt <= cutoff + 14
    LEFT JOIN (@models_of(known)) AS models ON models.atm_id = cutoff || daily.atm_id
)
SELECT cutoff, model, count(miss) AS n_pairs, @rms(miss) AS rmse_kwd, avg(abs(miss)) AS mae_kwd
FROM errors
GROUP BY cutoff, model
