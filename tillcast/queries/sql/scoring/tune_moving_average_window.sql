-- uses: history
WITH errors AS (
    SELECT atm_id, window_size, withdrawn_kwd - avg(withdrawn_kwd) OVER (
        PARTITION BY atm_id, window_size ORDER BY dt ROWS BETWEEN window_size PRECEDING AND 1 PRECEDING
    ) AS miss
    FROM (SELECT *, unnest([3, 7, 14, 28, 56]) AS window_size FROM (@last_of_day(history)))
), scores AS (
    SELECT atm_id, window_size, count(*) AS n_errors, if(@rms(miss) < 1e-6, 0, @rms(miss)) AS rmse_kwd
    FROM errors WHERE miss IS NOT NULL GROUP BY atm_id, window_size
)
SELECT * EXCLUDE (tied), window_size = min(window_size) FILTER (tied) OVER (PARTITION BY atm_id) AS is_best
FROM (SELECT *, rmse_kwd <= min(rmse_kwd) OVER (PARTITION BY atm_id) + 1e-6 AS tied FROM scores)
