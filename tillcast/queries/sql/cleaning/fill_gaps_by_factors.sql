-- uses: capped, clean_daily_panel
WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, atm_id, dt, withdrawn_kwd, 1e0 AS machine_factor, 1e0 AS day_factor FROM capped
    UNION ALL
    SELECT sweep + 1, atm_id, dt, withdrawn_kwd, size,
        coalesce(sum(withdrawn_kwd) OVER (PARTITION BY dt) / nullif(sum(size) OVER (PARTITION BY dt), 0), 0)
    FROM (
        SELECT *, coalesce(sum(withdrawn_kwd) OVER machine / nullif(sum(day_factor) OVER machine, 0), 0) AS size
        FROM sweeps WHERE sweep < 10 WINDOW machine AS (PARTITION BY atm_id)
    )
), machines AS (
    SELECT atm_id, max(machine_factor) AS machine_factor FROM sweeps WHERE sweep = 10 GROUP BY atm_id
), days AS (
    SELECT dt, max(day_factor) AS day_factor FROM sweeps WHERE sweep = 10 GROUP BY dt
)
SELECT atm_id, dt, machine_factor, day_factor, machine_factor * day_factor AS estimated_kwd
FROM clean_daily_panel JOIN machines USING (atm_id) LEFT JOIN days USING (dt)
WHERE withdrawn_kwd IS NULL
