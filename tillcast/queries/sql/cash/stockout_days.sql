-- uses: cash_days, standing_loads
SELECT days.atm_id, dt, load_dt, loaded_kwd, withdrawn_kwd,
    loaded_kwd - sum(drawn_kwd) OVER (PARTITION BY days.atm_id, load_dt ORDER BY dt) AS balance_kwd
FROM cash_days AS days ASOF JOIN standing_loads AS loads ON days.atm_id = loads.atm_id AND dt >= load_dt
QUALIFY balance_kwd <= 10 + 1e-6
