-- uses: daily
WITH amounts AS (
    SELECT *, quantile_cont(amount, 0.995) OVER (PARTITION BY atm_id, measure) AS cap
    FROM daily UNPIVOT (amount FOR measure IN (withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count))
)
SELECT atm_id, measure, count(*) AS n_days, cap, count(*) FILTER (amount - cap > 1e-6) AS n_capped,
    coalesce(sum(amount - cap) FILTER (amount - cap > 1e-6), 0) AS amount_cut
FROM amounts
GROUP BY atm_id, measure, cap
