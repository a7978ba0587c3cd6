-- uses: train_ses
SELECT * FROM train_ses
