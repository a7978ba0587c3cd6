-- uses: daily
SELECT atm_id,
    quantile_cont(withdrawn_kwd, 0.995) AS withdrawn_kwd, quantile_cont(withdraw_count, 0.995) AS withdraw_count,
    quantile_cont(deposited_kwd, 0.995) AS deposited_kwd, quantile_cont(deposit_count, 0.995) AS deposit_count
FROM daily
GROUP BY atm_id
