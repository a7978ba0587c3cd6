-- uses: actuals
WITH filled AS (
    SELECT *,
        coalesce(last_value(withdrawn_kwd IGNORE NULLS) OVER up, last_value(withdrawn_kwd IGNORE NULLS) OVER down) AS a,
        coalesce(last_value(withdraw_count IGNORE NULLS) OVER up, last_value(withdraw_count IGNORE NULLS) OVER down)
            AS c
    FROM actuals
    WINDOW up AS (PARTITION BY atm_id ORDER BY dt), down AS (PARTITION BY atm_id ORDER BY dt DESC)
)
SELECT dt, atm_id, @or_zero(a) AS withdrawn_kwd, @or_zero(c) AS withdraw_count,
    filled.withdrawn_kwd IS NULL AS imputed_kwd, filled.withdraw_count IS NULL AS imputed_cnt
FROM filled
