-- uses: capped
WITH events AS (
    SELECT DISTINCT region, event_dt, kind, name FROM region_calendar
    WHERE event_dt IS NOT NULL AND kind IS NOT NULL AND name IS NOT NULL
), near AS (
    SELECT *, CAST(dt - event_dt AS INT) AS offset_days FROM capped JOIN events USING (region)
    WHERE abs(dt - event_dt) <= 3
), lent AS (
    SELECT atm_id, dt + unnest([-28, -21, -14, -7, 7, 14, 21, 28]) AS dt, withdrawn_kwd
    FROM capped ANTI JOIN near USING (atm_id, dt)
), baselines AS (
    SELECT atm_id, dt, avg(withdrawn_kwd) AS baseline FROM lent GROUP BY atm_id, dt
)
SELECT region, kind, name, offset_days, count(DISTINCT event_dt) AS n_events, count(*) AS n_days,
    avg(withdrawn_kwd) AS mean_kwd, avg(baseline) AS baseline_kwd, mean_kwd / nullif(baseline_kwd, 0) AS demand_index
FROM near JOIN baselines USING (atm_id, dt)
GROUP BY region, kind, name, offset_days
