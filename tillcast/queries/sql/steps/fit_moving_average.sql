-- uses: train_moving_average
SELECT * FROM train_moving_average
