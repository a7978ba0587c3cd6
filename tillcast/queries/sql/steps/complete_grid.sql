-- uses: actuals, submissions
SELECT dt, atm_id, @or_zero(amount) AS predicted_withdrawn_kwd, @whole(number) AS predicted_withdraw_count, filled
FROM (@if_short(submissions))
