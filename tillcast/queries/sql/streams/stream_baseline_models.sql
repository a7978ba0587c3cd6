-- uses: history, train_naive, train_moving_average
SELECT * EXCLUDE (window_size)
FROM (SELECT atm_id, max(dt) AS last_dt FROM history GROUP BY atm_id)
JOIN train_naive USING (atm_id) JOIN train_moving_average USING (atm_id)
