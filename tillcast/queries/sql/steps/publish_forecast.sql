-- uses: predict_ses
SELECT * FROM predict_ses
