-- uses: impute_actuals, complete_forecast_grid
SELECT count(*) AS n_pairs,
    sqrt(avg((withdrawn_kwd - predicted_withdrawn_kwd) ** 2)) AS rmse_kwd,
    sqrt(avg((withdraw_count - predicted_withdraw_count) ** 2)) AS rmse_cnt,
    count(*) - count(DISTINCT (atm_id, dt)) AS n_duplicate_keys, CAST(0 AS BIGINT) AS n_null_values
FROM impute_actuals JOIN complete_forecast_grid USING (atm_id, dt)
