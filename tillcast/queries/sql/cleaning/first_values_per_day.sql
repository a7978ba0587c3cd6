-- uses: usable_feed
SELECT atm_id, dt,
    first(reported_dt ORDER BY seq) FILTER (reported_dt IS NOT NULL) AS reported_dt,
    first(dup_flag ORDER BY seq) FILTER (dup_flag IS NOT NULL) AS dup_flag
FROM usable_feed
GROUP BY atm_id, dt
