-- uses: keyed_feed, request_rows
WITH flows AS (
    SELECT atm_id, dt, seq, @or_zero(withdrawn_kwd) AS withdrawn_kwd, @or_zero(deposited_kwd) AS withdraw_count
    FROM keyed_feed
), needs AS (
    SELECT dt, atm_id, coalesce(recycles, false) AS recycles, @or_zero(ses_level_kwd) AS predicted_withdrawn_kwd,
        @or_zero(ses_level_cnt) AS predicted_deposited_kwd,
        predicted_withdrawn_kwd - if(recycles, predicted_deposited_kwd, 0) AS net_kwd
    FROM (SELECT DISTINCT * FROM request_rows)
    LEFT JOIN (@ses_of(flows)) USING (atm_id)
    LEFT JOIN atm_cassettes USING (atm_id)
)
SELECT *, sum(net_kwd) OVER (PARTITION BY atm_id ORDER BY dt) AS cumulative_net_kwd FROM needs
