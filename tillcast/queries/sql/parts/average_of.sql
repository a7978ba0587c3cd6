-- The moving-average parameters for the history in $1.
SELECT atm_id, avg(withdrawn_kwd) AS ma_kwd, avg(withdraw_count) AS ma_cnt, 14 AS window_size, count(*) AS n_used
FROM (SELECT * FROM (@last_of_day($1)) QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY dt DESC) <= 14)
GROUP BY atm_id
