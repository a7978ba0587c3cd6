-- uses: daily
SELECT atm_id, max(dt) + 1 AS dt,
    sum(if(age = 1, y, 0)) AS withdrawn_kwd_lag1,
    sum(if(age = 7, y, 0)) AS withdrawn_kwd_lag7,
    sum(if(age = 14, y, 0)) AS withdrawn_kwd_lag14,
    if(count(*) FILTER (age <= 7) >= 4, avg(y) FILTER (age <= 7), 0) AS withdrawn_kwd_ma7,
    if(count(*) FILTER (age <= 14) >= 8, avg(y) FILTER (age <= 14), 0) AS withdrawn_kwd_ma14
FROM (SELECT atm_id, dt, withdrawn_kwd AS y, max(dt) OVER (PARTITION BY atm_id) + 1 - dt AS age FROM daily)
GROUP BY atm_id
