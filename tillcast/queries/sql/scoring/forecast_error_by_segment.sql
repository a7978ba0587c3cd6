-- uses: pairs
WITH placed AS (
    SELECT pairs.*, coalesce(region, 'unknown') AS region, coalesce(location_type, 'unknown') AS location_type
    FROM pairs LEFT JOIN atm_metadata USING (atm_id)
)
SELECT ['region_type', 'region', 'type', 'fleet'][grouping(region, location_type) + 1] AS grain, region, location_type,
    count(DISTINCT atm_id) AS n_machines, count(*) AS n_pairs, @rms(error_kwd) AS rmse_kwd, @rms(error_cnt) AS rmse_cnt
FROM placed
GROUP BY CUBE (region, location_type)
HAVING count(*) > 0
