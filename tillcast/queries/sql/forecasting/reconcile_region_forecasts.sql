-- uses: regional_daily
WITH totals AS (
    SELECT region AS atm_id, dt, 0 AS seq, sum(withdrawn_kwd) AS withdrawn_kwd, 0e0 AS withdraw_count
    FROM regional_daily GROUP BY region, dt
), levels AS (
    SELECT atm_id AS region, ses_level_kwd AS region_level_kwd FROM (@ses_of(totals))
), machines AS (
    SELECT atm_id, region, sum(if(recency <= 14, withdrawn_kwd, 0)) AS recent
    FROM (SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY dt DESC) AS recency FROM regional_daily)
    GROUP BY atm_id, region
)
SELECT atm_id, region, region_level_kwd,
    if(sum(recent) OVER pool = 0, 1 / count(*) OVER pool, recent / sum(recent) OVER pool) AS share,
    share * region_level_kwd AS level_kwd
FROM machines JOIN levels USING (region)
WINDOW pool AS (PARTITION BY region)
