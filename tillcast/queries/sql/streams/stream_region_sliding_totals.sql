-- uses: regional_daily
SELECT region, first_dt, first_dt + 6 AS last_dt, CAST(sum(n_reports) AS BIGINT) AS n_reports,
    sum(withdrawn_kwd) AS withdrawn_kwd
FROM (SELECT *, dt - CAST(unnest(range(7)) AS INT) AS first_dt FROM regional_daily)
GROUP BY region, first_dt
