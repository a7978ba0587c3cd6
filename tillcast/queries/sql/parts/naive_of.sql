-- The last values of the history in $1.
SELECT atm_id, withdrawn_kwd AS last_withdrawn_kwd, withdraw_count AS last_withdraw_count
FROM $1
QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY dt DESC, seq DESC) = 1
