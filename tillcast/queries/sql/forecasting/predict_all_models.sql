-- uses: predict_naive, predict_moving_average, predict_ses
SELECT 'naive' AS model, * FROM predict_naive
UNION ALL SELECT 'moving_average', * FROM predict_moving_average
UNION ALL SELECT 'ses', * FROM predict_ses
UNION ALL SELECT 'final', * FROM predict_ses
