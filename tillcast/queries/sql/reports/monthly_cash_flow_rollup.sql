-- uses: capped
WITH months AS (
    SELECT grain, place AS region, @month(dt) AS month_start, count(DISTINCT atm_id) AS n_machines,
        sum(withdrawn_kwd) AS withdrawn_kwd, sum(deposited_kwd) AS deposited_kwd
    FROM (
        SELECT *, unnest(['region', 'fleet']) AS grain, unnest([coalesce(region, 'unknown'), NULL]) AS place FROM capped
    )
    GROUP BY 1, 2, 3
)
SELECT now.*, was.withdrawn_kwd AS prior_year_withdrawn_kwd
FROM months AS now
LEFT JOIN months AS was ON was.region IS NOT DISTINCT FROM now.region
    AND was.month_start = now.month_start - INTERVAL 1 YEAR
