-- uses: typed_submissions, submissions
SELECT dt, atm_id, @or_zero(amount) AS predicted_withdrawn_kwd, @whole(number) AS predicted_withdraw_count, seq,
    n_versions
FROM submissions JOIN (SELECT atm_id, dt, count(*) AS n_versions FROM typed_submissions GROUP BY ALL) USING (atm_id, dt)
