-- uses: keyed_feed, usable_feed, daily, clean_daily_panel
SELECT (SELECT count(*) FROM atm_feed) AS n_input,
    (SELECT count(*) FROM atm_feed) - (SELECT count(*) FROM keyed_feed) AS n_bad_key,
    (SELECT count(*) FROM keyed_feed WHERE flagged) AS n_flagged,
    count(*) AS n_kept,
    count(*) FILTER (withdrawn_kwd < 0) AS n_negative_withdrawn_kwd,
    count(*) FILTER (withdraw_count < 0) AS n_negative_withdraw_count,
    count(*) FILTER (deposited_kwd < 0) AS n_negative_deposited_kwd,
    count(*) FILTER (deposit_count < 0) AS n_negative_deposit_count,
    (SELECT count(*) FROM daily) AS n_merged,
    (SELECT count(*) FROM clean_daily_panel) AS n_aligned
FROM usable_feed
