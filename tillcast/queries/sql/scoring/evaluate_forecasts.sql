-- uses: pairs
SELECT count(*) AS n_pairs, @rms(error_kwd) AS rmse_kwd, @rms(error_cnt) AS rmse_cnt,
    count(*) - count(DISTINCT (atm_id, dt)) AS n_duplicate_keys,
    2 * count(*) - count(error_kwd) - count(error_cnt) AS n_null_values
FROM pairs
