-- uses: distinct_requests, deployed_ses
WITH donors AS (
    SELECT atm_id, region, location_type, @or_zero(ses_level_kwd) AS level
    FROM deployed_ses LEFT JOIN atm_metadata USING (atm_id)
    WHERE ses_level_kwd IS NOT NULL
), machines AS (
    SELECT DISTINCT atm_id, region, location_type FROM distinct_requests LEFT JOIN atm_metadata USING (atm_id)
), offers AS (
    SELECT atm_id, 1 AS rank, 'own' AS basis, level, 1 AS n FROM donors
    UNION ALL
    SELECT atm_id, 2, 'segment', level, n FROM machines
    JOIN (SELECT region, location_type, median(level) AS level, count(*) AS n FROM donors GROUP BY ALL)
    USING (region, location_type)
    UNION ALL
    SELECT atm_id, 3, 'region', level, n FROM machines
    JOIN (SELECT region, median(level) AS level, count(*) AS n FROM donors GROUP BY ALL) USING (region)
    UNION ALL
    SELECT atm_id, 4, 'fleet', (SELECT median(level) FROM donors), (SELECT count(*) FROM donors) FROM machines
    WHERE EXISTS (SELECT * FROM donors)
    UNION ALL
    SELECT atm_id, 5, 'none', 0, 0 FROM machines
)
SELECT dt, atm_id, level AS predicted_withdrawn_kwd, basis, n AS n_donors
FROM distinct_requests JOIN offers USING (atm_id)
QUALIFY rank = min(rank) OVER (PARTITION BY atm_id)
