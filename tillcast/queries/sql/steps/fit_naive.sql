-- uses: train_naive
SELECT * FROM train_naive
