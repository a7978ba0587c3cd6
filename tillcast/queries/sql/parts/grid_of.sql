-- Every weight's error and final level for the history in $1.
WITH series AS (
    SELECT atm_id, measure, list(y ORDER BY dt, seq) AS ys, max(dt) AS last_dt
    FROM (SELECT atm_id, dt, seq, withdrawn_kwd, withdraw_count FROM $1)
    UNPIVOT (y FOR measure IN (withdrawn_kwd, withdraw_count))
    GROUP BY atm_id, measure
), fits AS (
    SELECT *, @smoothed(ys) AS fit FROM (SELECT *, unnest(range(5, 100, 5)) / 100 AS alpha FROM series)
)
SELECT atm_id, measure, alpha, fit[1] AS level, fit[2] AS sse, len(ys) AS n, last_dt FROM fits
