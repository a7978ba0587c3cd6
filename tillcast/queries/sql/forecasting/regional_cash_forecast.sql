-- uses: distinct_requests, deployed_ses
WITH homes AS (
    SELECT atm_id, region FROM atm_region_lookup WHERE region IS NOT NULL GROUP BY atm_id, region
    QUALIFY row_number() OVER (PARTITION BY atm_id ORDER BY count(*) DESC, region) = 1
), days AS (
    SELECT coalesce(region, 'unknown') AS region, dt, count(*) AS n_machines,
        count(*) - count(deployed_ses.atm_id) AS n_unmodelled, sum(@or_zero(ses_level_kwd)) AS predicted_kwd
    FROM distinct_requests LEFT JOIN homes USING (atm_id) LEFT JOIN deployed_ses USING (atm_id)
    GROUP BY 1, 2
)
SELECT *, sum(predicted_kwd) OVER (PARTITION BY region ORDER BY dt) AS cumulative_kwd FROM days
