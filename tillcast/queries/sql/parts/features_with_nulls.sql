-- uses: clean_daily_panel
SELECT *, CAST(isodow(dt) - 1 AS INT) AS dow, CAST(isodow(dt) IN (5, 6) AS INT) AS is_weekend,
    CAST(day(dt) AS INT) AS dom, CAST(month(dt) AS INT) AS month,
    @features_of(withdrawn_kwd), @features_of(withdraw_count), @features_of(deposited_kwd), @features_of(deposit_count)
FROM clean_daily_panel
WINDOW days AS (PARTITION BY atm_id ORDER BY dt),
    week AS (PARTITION BY atm_id ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    fortnight AS (PARTITION BY atm_id ORDER BY dt ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
