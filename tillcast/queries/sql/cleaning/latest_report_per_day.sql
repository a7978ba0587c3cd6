-- uses: keyed_feed
SELECT dt, atm_id, region, withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count, seq,
    count(*) OVER (PARTITION BY atm_id, dt) AS n_reports
FROM keyed_feed
QUALIFY seq = max(seq) OVER (PARTITION BY atm_id, dt)
