-- uses: usable_feed, clean_daily_panel
WITH early AS (
    SELECT * FROM usable_feed WHERE report_day IS NULL OR report_day <= DATE '2025-06-15'
), early_sums AS (@sums_of(early))
SELECT now.*, if(was.dt IS NULL, 'inserted', 'updated') AS action
FROM clean_daily_panel AS now
LEFT JOIN (@panel_of(early_sums)) AS was ON was.atm_id = now.atm_id AND was.dt = now.dt
WHERE was.dt IS NULL
    OR was.region IS DISTINCT FROM now.region
    OR (was.withdrawn_kwd IS NULL AND now.withdrawn_kwd IS NOT NULL)
    OR greatest(
        abs(was.withdrawn_kwd - now.withdrawn_kwd), abs(was.withdraw_count - now.withdraw_count),
        abs(was.deposited_kwd - now.deposited_kwd), abs(was.deposit_count - now.deposit_count)
    ) > 1e-6
