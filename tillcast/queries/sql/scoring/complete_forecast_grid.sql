-- uses: actuals, submissions
SELECT dt, atm_id, @or_zero(amount) AS predicted_withdrawn_kwd, @whole(number) AS predicted_withdraw_count,
    seq IS NULL AS filled
FROM (@cells_for(submissions)) LEFT JOIN submissions USING (atm_id, dt)
