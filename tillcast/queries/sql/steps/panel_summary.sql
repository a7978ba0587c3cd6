-- uses: clean_daily_panel
SELECT count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT atm_id) AS n_machines
FROM clean_daily_panel
