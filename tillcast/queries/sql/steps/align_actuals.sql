-- uses: actuals, submissions
SELECT dt, atm_id, withdrawn_kwd, withdraw_count, amount AS predicted_withdrawn_kwd, number AS predicted_withdraw_count
FROM actuals JOIN submissions USING (atm_id, dt)
