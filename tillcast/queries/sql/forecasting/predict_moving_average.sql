-- uses: distinct_requests, deployed
SELECT dt, atm_id, @or_zero(amount) AS predicted_withdrawn_kwd, @whole(number) AS predicted_withdraw_count
FROM distinct_requests LEFT JOIN (SELECT * FROM deployed WHERE model = 'moving_average') USING (atm_id)
