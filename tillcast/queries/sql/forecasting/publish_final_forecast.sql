-- uses: distinct_requests, train_ses
SELECT dt, atm_id, @or_zero(ses_level_kwd) AS predicted_withdrawn_kwd,
    @nearly_whole(ses_level_cnt) AS predicted_withdraw_count
FROM distinct_requests LEFT JOIN train_ses USING (atm_id)
