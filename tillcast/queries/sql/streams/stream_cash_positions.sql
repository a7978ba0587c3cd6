-- uses: cash_days, standing_loads, deployed_ses
WITH latest AS (
    SELECT * FROM standing_loads QUALIFY load_dt = max(load_dt) OVER (PARTITION BY atm_id)
), balances AS (
    SELECT latest.atm_id, load_dt, loaded_kwd, max(dt) AS last_dt,
        loaded_kwd - coalesce(sum(drawn_kwd), 0) AS balance_kwd
    FROM latest LEFT JOIN cash_days ON latest.atm_id = cash_days.atm_id AND dt >= load_dt
    GROUP BY latest.atm_id, load_dt, loaded_kwd
)
SELECT balances.*, if(ses_level_kwd > 0, greatest(balance_kwd, 0) / ses_level_kwd, NULL) AS days_left
FROM balances LEFT JOIN deployed_ses USING (atm_id)
