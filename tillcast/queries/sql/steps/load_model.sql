SELECT * REPLACE (@finite(ma_kwd) AS ma_kwd, @finite(ma_cnt) AS ma_cnt) FROM stored_ma_params
