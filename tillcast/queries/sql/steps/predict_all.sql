-- uses: predict_all_models
SELECT * FROM predict_all_models WHERE model <> 'final'
