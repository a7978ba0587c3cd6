-- uses: keyed_feed
WITH marked AS (
    SELECT atm_id, flagged, @or_zero(withdrawn_kwd) AS amount,
        seq > min(seq) OVER (PARTITION BY atm_id, dt, withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count)
            AS again
    FROM keyed_feed
)
SELECT atm_id, count(*) AS n_rows,
    count(*) FILTER (again AND flagged) AS n_flagged_repeats,
    count(*) FILTER (again AND NOT flagged) AS n_unflagged_repeats,
    count(*) FILTER (flagged AND NOT again) AS n_flagged_originals,
    sum(if(again AND NOT flagged, amount, 0)) AS unflagged_repeat_kwd,
    sum(if(flagged AND NOT again, amount, 0)) AS flagged_original_kwd
FROM marked
GROUP BY atm_id
