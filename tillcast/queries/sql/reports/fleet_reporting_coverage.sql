-- uses: daily
WITH calendar AS (
    SELECT first_dt + CAST(unnest(range(last_dt - first_dt + 1)) AS INT) AS dt
    FROM (SELECT min(dt) AS first_dt, max(dt) AS last_dt FROM daily)
), service AS (
    SELECT atm_id, dt, coalesce(region, 'unknown') AS region
    FROM atm_metadata JOIN calendar ON dt BETWEEN coalesce(installed_date, dt) AND coalesce(decommissioned_date, dt)
)
SELECT service.region, dt, count(*) AS n_in_service, count(n_reports) AS n_reporting,
    n_reporting / n_in_service AS coverage
FROM service LEFT JOIN daily USING (atm_id, dt)
GROUP BY 1, 2
