-- uses: features_with_nulls
SELECT dt, atm_id, region, withdrawn_kwd, withdraw_count, deposited_kwd, deposit_count, dow, is_weekend, dom, month,
    ifnull(COLUMNS('^(.*_(?:lag|ma)[0-9]+)$'), 0) AS '\1'
FROM features_with_nulls
