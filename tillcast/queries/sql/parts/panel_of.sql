-- The clean panel over the daily sums in $1.
WITH machines AS (
    SELECT atm_id, min(dt) AS first_dt, max(dt) AS last_dt,
        quantile_cont(withdrawn_kwd, 0.995) AS cap_1, quantile_cont(withdraw_count, 0.995) AS cap_2,
        quantile_cont(deposited_kwd, 0.995) AS cap_3, quantile_cont(deposit_count, 0.995) AS cap_4
    FROM $1 GROUP BY atm_id
), calendar AS (
    SELECT *, first_dt + CAST(unnest(range(last_dt - first_dt + 1)) AS INT) AS dt FROM machines
)
SELECT dt, atm_id,
    coalesce(
        last_value(region IGNORE NULLS) OVER (PARTITION BY atm_id ORDER BY dt),
        last_value(region IGNORE NULLS) OVER (PARTITION BY atm_id ORDER BY dt DESC)
    ) AS region,
    if(withdrawn_kwd > cap_1, cap_1, withdrawn_kwd) AS withdrawn_kwd,
    if(withdraw_count > cap_2, cap_2, withdraw_count) AS withdraw_count,
    if(deposited_kwd > cap_3, cap_3, deposited_kwd) AS deposited_kwd,
    if(deposit_count > cap_4, cap_4, deposit_count) AS deposit_count
FROM calendar LEFT JOIN $1 USING (atm_id, dt)
