-- uses: deployed_ses
-- Brute force on purpose: the haversine distance of every pair, to hold the grid search to.
WITH placed AS (
    SELECT atm_id, radians(latitude) AS north, radians(longitude) AS east, ses_level_kwd
    FROM atm_metadata LEFT JOIN deployed_ses USING (atm_id)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
), pairs AS (
    SELECT a.atm_id, b.atm_id AS peer_id, @or_zero(b.ses_level_kwd) AS peer_level_kwd,
        sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2 AS haversine,
        CAST(floor(2 * 6371000 * asin(least(sqrt(haversine), 1)) + 0.5) AS BIGINT) AS distance_m
    FROM placed AS a JOIN placed AS b ON a.atm_id <> b.atm_id AND b.ses_level_kwd IS NOT NULL
)
SELECT atm_id, CAST(row_number() OVER (PARTITION BY atm_id ORDER BY distance_m, peer_id) AS INT) AS peer_rank,
    peer_id, distance_m, peer_level_kwd
FROM pairs
QUALIFY peer_rank <= 3
