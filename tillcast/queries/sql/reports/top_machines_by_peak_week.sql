-- uses: regional_daily
WITH weeks AS (
    SELECT region, atm_id, dt AS peak_end_dt,
        round(sum(withdrawn_kwd) OVER (PARTITION BY atm_id ORDER BY dt RANGE INTERVAL 6 DAYS PRECEDING), 3) AS peak_kwd
    FROM regional_daily
), peaks AS (
    SELECT * FROM weeks QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY peak_kwd DESC, peak_end_dt) = 1
)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY peak_kwd DESC, atm_id) AS INT) AS peak_rank,
    atm_id, peak_kwd, peak_end_dt
FROM peaks
QUALIFY peak_rank <= 10
