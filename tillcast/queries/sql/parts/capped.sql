-- uses: clean_daily_panel
SELECT * FROM clean_daily_panel WHERE withdrawn_kwd IS NOT NULL
