-- uses: train_all_models
SELECT * FROM train_all_models
