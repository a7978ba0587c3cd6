-- uses: capped
WITH splits AS (
    SELECT atm_id, dt AS shift_dt, count(*) OVER earlier AS n_before, count(*) OVER later AS n_after,
        avg(withdrawn_kwd) OVER earlier AS mean_before_kwd, avg(withdrawn_kwd) OVER later AS mean_after_kwd
    FROM capped
    WINDOW earlier AS (PARTITION BY atm_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY atm_id ORDER BY dt ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), gains AS (
    SELECT *, n_before * n_after / (n_before + n_after) * (mean_before_kwd - mean_after_kwd) ** 2 AS gain,
        max(gain) OVER (PARTITION BY atm_id) AS best
    FROM splits WHERE n_before >= 14 AND n_after >= 14
)
SELECT * EXCLUDE (gain, best) FROM gains
WHERE best - gain <= 1e-9 * (1 + best)
QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY shift_dt) = 1
