-- uses: clean_daily_panel, daily
SELECT dt, atm_id, clean_daily_panel.region, daily.* EXCLUDE (dt, atm_id, region)
FROM clean_daily_panel LEFT JOIN daily USING (atm_id, dt)
