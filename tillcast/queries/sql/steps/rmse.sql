-- uses: align_actuals
SELECT sqrt(avg((withdrawn_kwd - predicted_withdrawn_kwd) ** 2)) AS rmse_kwd,
    sqrt(avg((withdraw_count - predicted_withdraw_count) ** 2)) AS rmse_cnt
FROM align_actuals
