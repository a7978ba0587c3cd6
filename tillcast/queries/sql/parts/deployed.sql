SELECT 'naive' AS model, atm_id, @finite(last_withdrawn_kwd) AS amount, @finite(last_withdraw_count) AS number
FROM stored_naive_params
UNION ALL SELECT 'moving_average', atm_id, @finite(ma_kwd), @finite(ma_cnt) FROM stored_ma_params
UNION ALL SELECT 'ses', atm_id, @finite(ses_level_kwd), @finite(ses_level_cnt) FROM stored_ses_params
