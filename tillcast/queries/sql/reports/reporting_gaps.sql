-- uses: clean_daily_panel
SELECT atm_id, min(dt) AS gap_start, max(dt) AS gap_end, CAST(count(*) AS INT) AS n_days
FROM (SELECT *, count(withdrawn_kwd) OVER (PARTITION BY atm_id ORDER BY dt) AS island FROM clean_daily_panel)
WHERE withdrawn_kwd IS NULL
GROUP BY atm_id, island
