-- uses: clean_daily_panel
WITH days AS (
    SELECT atm_id, dt, 0 AS seq, @or_zero(withdrawn_kwd) AS withdrawn_kwd, @or_zero(withdraw_count) AS withdraw_count
    FROM clean_daily_panel
)
@models_of(days)
