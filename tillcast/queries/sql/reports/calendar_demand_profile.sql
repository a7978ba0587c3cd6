-- uses: capped
WITH days AS (
    SELECT coalesce(location_type, 'unknown') AS site, withdrawn_kwd, isodow(dt) - 1 AS dow,
        CAST(isodow(dt) IN (5, 6) AS BIGINT) AS is_weekend, day(dt) AS dom, month(dt) AS month
    FROM capped LEFT JOIN atm_metadata USING (atm_id)
), sites AS (
    SELECT site, avg(withdrawn_kwd) AS site_mean FROM days GROUP BY site
)
SELECT site AS location_type, feature, CAST(number AS INT) AS feature_value, count(*) AS n_days,
    avg(withdrawn_kwd) AS mean_kwd, mean_kwd / nullif(max(site_mean), 0) AS demand_index
FROM (FROM days UNPIVOT (number FOR feature IN (dow, is_weekend, dom, month))) JOIN sites USING (site)
GROUP BY 1, 2, 3
