-- uses: history
SELECT atm_id, CAST(row_number() OVER (PARTITION BY atm_id ORDER BY dt DESC, seq DESC) AS INT) AS recency,
    seq, dt, withdrawn_kwd, withdraw_count
FROM history
QUALIFY recency <= 14
