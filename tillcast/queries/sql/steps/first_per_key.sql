-- uses: typed_actuals
SELECT atm_id, dt,
    first(withdrawn_kwd ORDER BY seq) FILTER (withdrawn_kwd IS NOT NULL) AS withdrawn_kwd,
    first(withdraw_count ORDER BY seq) FILTER (withdraw_count IS NOT NULL) AS withdraw_count
FROM typed_actuals
WHERE dt IS NOT NULL AND atm_id IS NOT NULL
GROUP BY atm_id, dt
