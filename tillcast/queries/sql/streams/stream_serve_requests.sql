-- uses: predict_ses
SELECT *, atm_id IN (SELECT atm_id FROM stored_ses_params) AS modelled FROM predict_ses
