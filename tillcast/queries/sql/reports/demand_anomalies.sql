-- uses: daily
WITH baselines AS (
    SELECT atm_id, dt, withdrawn_kwd, list(withdrawn_kwd) OVER past AS ys, median(withdrawn_kwd) OVER past AS median_kwd
    FROM daily
    WINDOW past AS (PARTITION BY atm_id ORDER BY dt
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
), judged AS (
    SELECT * EXCLUDE (ys), list_median([abs(y - median_kwd) FOR y IN ys]) AS mad_kwd FROM baselines WHERE len(ys) >= 14
)
SELECT *, if(withdrawn_kwd > median_kwd, 'high', 'low') AS direction
FROM judged
WHERE abs(withdrawn_kwd - median_kwd) > 6 * mad_kwd + 1e-6
