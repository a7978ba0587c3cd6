SELECT atm_id, load_dt, arg_max(loaded_kwd, seq) AS loaded_kwd
FROM cash_loads
WHERE atm_id IS NOT NULL AND load_dt IS NOT NULL AND @finite(loaded_kwd) >= 0
GROUP BY atm_id, load_dt
