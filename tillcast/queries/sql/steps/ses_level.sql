-- uses: history
WITH series AS (
    SELECT atm_id, 3e-1 AS alpha,
        list(withdrawn_kwd ORDER BY dt, seq) AS amounts, list(withdraw_count ORDER BY dt, seq) AS counts
    FROM history GROUP BY atm_id
)
SELECT atm_id, (@smoothed(amounts))[1] AS ses_level_kwd, (@smoothed(counts))[1] AS ses_level_cnt FROM series
