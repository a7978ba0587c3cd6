-- uses: keyed_feed
WITH listed AS (
    SELECT atm_id, region FROM atm_metadata UNION SELECT atm_id, region FROM atm_region_lookup
), machines AS (
    SELECT atm_id FROM listed UNION SELECT atm_id FROM keyed_feed UNION SELECT atm_id FROM stored_ses_params
), reports AS (
    SELECT atm_id, count(*) AS n, max(dt) AS last_dt,
        count(*) FILTER (dt < installed_date OR dt > decommissioned_date) AS stray
    FROM keyed_feed LEFT JOIN atm_metadata USING (atm_id)
    GROUP BY atm_id
)
SELECT atm_id,
    EXISTS (FROM atm_metadata AS t WHERE t.atm_id = m.atm_id) AS registered,
    EXISTS (FROM atm_region_lookup AS t WHERE t.atm_id = m.atm_id) AS in_lookup,
    EXISTS (FROM stored_ses_params AS t WHERE t.atm_id = m.atm_id) AS modelled,
    coalesce(n, 0) AS n_reports, last_dt, coalesce(stray, 0) AS n_out_of_service,
    (SELECT count(DISTINCT region) FROM listed AS t WHERE t.atm_id = m.atm_id) > 1 AS region_conflict
FROM machines AS m LEFT JOIN reports USING (atm_id)
WHERE atm_id IS NOT NULL
