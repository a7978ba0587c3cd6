-- uses: features_with_nulls
SELECT dt, atm_id, withdrawn_kwd, withdraw_count, dow, CAST(dow IN (5, 6) AS INT) AS is_weekend, dom, month,
    COLUMNS('^withdraw.*_(?:lag|ma)[0-9]+$')
FROM features_with_nulls
